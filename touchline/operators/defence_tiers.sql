-- Each title labelled by the champion's defensive tier.
SELECT league_key, league_name, season, season_label, champion_def_rank,
    CASE WHEN champion_def_rank > 0 AND champion_def_rank <= 1 THEN 'Rank 1 (Best)'
         WHEN champion_def_rank > 1 AND champion_def_rank <= 3 THEN 'Rank 2-3'
         WHEN champion_def_rank > 3 AND champion_def_rank <= 100 THEN 'Rank 4+' END AS defence_tier
FROM ({{hypothesis_summary}})
