-- Raw rows removed by cleaning: later copies of a (league_key, season, team_id)
-- key in load order, then rows missing a critical column, with the reason.
WITH typed AS ({{typed_standings}}),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY league_key, season, team_id ORDER BY loaded_at, row_id) AS copy_no,
        first_value(row_id) OVER (PARTITION BY league_key, season, team_id ORDER BY loaded_at, row_id) AS first_row
    FROM typed
)
SELECT row_id,
    CASE WHEN copy_no > 1 THEN 'duplicate'
         WHEN team_name IS NULL THEN 'null_team_name'
         WHEN position IS NULL THEN 'null_position'
         WHEN goals_against IS NULL THEN 'null_goals_against'
         WHEN games_played IS NULL THEN 'null_games_played' END AS reason,
    CASE WHEN copy_no > 1 THEN first_row END AS kept_row_id
FROM ranked
WHERE copy_no > 1 OR team_name IS NULL OR position IS NULL
   OR goals_against IS NULL OR games_played IS NULL
