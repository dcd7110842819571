-- Clean rows whose goals against is an outlier within the league-season.
WITH clean AS ({{clean_standings}})
SELECT row_id, league_key, season_label, team_name, position, goals_against, goals_against_zscore
FROM clean WHERE goals_against_is_outlier
