-- Share of titles won by the best defence and by a top-three defence.
SELECT count(*)::BIGINT AS seasons,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE champion_def_rank = 1) * 100.0 / count(*) END AS pct_rank1,
    CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE champion_def_rank <= 3) * 100.0 / count(*) END AS pct_top3
FROM ({{hypothesis_summary}})
