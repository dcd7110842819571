-- Every position-1 feature row with goals against and defensive rank.
SELECT row_id, league_key, season_label, team_name, goals_against, defensive_rank
FROM ({{feature_rows}}) WHERE position = 1
