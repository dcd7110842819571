-- Titles per league in each defensive tier, zero-filled, with a total.
SELECT league_key,
    count(*) FILTER (WHERE champion_def_rank > 0 AND champion_def_rank <= 1)::BIGINT AS rank_1_best,
    count(*) FILTER (WHERE champion_def_rank > 1 AND champion_def_rank <= 3)::BIGINT AS rank_2_3,
    count(*) FILTER (WHERE champion_def_rank > 3 AND champion_def_rank <= 100)::BIGINT AS rank_4_plus,
    count(*)::BIGINT AS total
FROM ({{hypothesis_summary}}) WHERE champion_def_rank > 0 AND champion_def_rank <= 100
GROUP BY league_key
