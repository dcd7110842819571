-- Clean rows breaking a business rule, one row per rule broken.
WITH clean AS ({{clean_standings}})
SELECT row_id, 'bad_position' AS rule FROM clean WHERE position < 1 OR position > 30
UNION ALL SELECT row_id, 'negative_ga' FROM clean WHERE goals_against < 0
UNION ALL SELECT row_id, 'zero_games' FROM clean WHERE games_played <= 0
UNION ALL SELECT row_id, 'unexpected_season' FROM clean
    WHERE season IS NULL OR season NOT BETWEEN 1990 AND 2025
