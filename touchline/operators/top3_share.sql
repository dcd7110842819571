-- Per configured league, % of its titles won with a top-three defence.
SELECT s.league_key, count(*) FILTER (WHERE champion_def_rank <= 3) * 100.0 / count(*) AS pct_top3_def,
    any_value(l.league_order)::BIGINT AS league_order
FROM ({{hypothesis_summary}}) s JOIN leagues l ON l.league_key = s.league_key
GROUP BY s.league_key
