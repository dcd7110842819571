-- Per league: % of titles with the best defence, mean champion rank and goals against.
SELECT league_key,
    round_even(count(*) FILTER (WHERE champion_def_rank = 1) * 100.0 / count(*) * 100, 0) / 100 AS rank1_pct,
    round_even(avg(champion_def_rank) * 100, 0) / 100 AS avg_def_rank,
    round_even(avg(champion_ga) * 100, 0) / 100 AS avg_ga
FROM ({{hypothesis_summary}}) GROUP BY league_key
