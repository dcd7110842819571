-- Mean champion goals against per league, ranked from fewest (ties by key).
WITH a AS (SELECT league_key, avg(champion_ga) AS avg_champion_ga FROM ({{hypothesis_summary}}) GROUP BY league_key)
SELECT league_key, avg_champion_ga,
    row_number() OVER (ORDER BY avg_champion_ga ASC NULLS LAST, league_key)::BIGINT AS sort_rank
FROM a
