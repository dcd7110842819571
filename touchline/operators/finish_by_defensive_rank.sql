-- For each defensive rank: teams, titles, top-four finishes and mean position.
SELECT defensive_rank, count(*) AS teams, count(*) FILTER (WHERE position = 1) AS titles, count(*) FILTER (WHERE position <= 4) AS top4,
    100.0 * count(*) FILTER (WHERE position = 1) / count(*) AS title_pct,
    100.0 * count(*) FILTER (WHERE position <= 4) / count(*) AS top4_pct, avg(position) AS avg_position
FROM ({{feature_rows}}) WHERE season IS NOT NULL GROUP BY defensive_rank
