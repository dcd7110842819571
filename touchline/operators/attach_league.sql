-- Title summary rows with the league dimension's name, country, display name and order.
SELECT s.league_key, l.league_name, s.season, s.season_label, s.champion_name, s.champion_points,
    s.champion_ga, s.champion_def_rank, s.had_best_defence, s.top4_avg_def_rank, l.country,
    replace(s.league_key, '_', ' ') AS display_name, l.league_order::BIGINT AS league_order
FROM ({{hypothesis_summary}}) s JOIN leagues l ON l.league_key = s.league_key
