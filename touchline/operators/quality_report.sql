-- Counts of what cleaning removed, repaired and found.
WITH rejects AS ({{clean_rejects}}),
typed AS ({{typed_standings}}),
clean AS ({{clean_standings}}),
repaired AS (
    SELECT count(*) AS n FROM typed t
    JOIN clean c ON c.row_id = t.row_id
    WHERE t.goals_against_avg IS NULL AND t.games_played > 0
)
SELECT
    (SELECT count(*) FROM typed)::BIGINT AS initial_rows,
    (SELECT count(*) FROM clean)::BIGINT AS final_rows,
    ((SELECT count(*) FROM typed) - (SELECT count(*) FROM clean))::BIGINT AS rows_dropped,
    (SELECT count(*) FROM rejects WHERE reason = 'duplicate')::BIGINT AS duplicates,
    (SELECT count(*) FROM rejects WHERE reason = 'null_team_name')::BIGINT AS team_name_dropped,
    (SELECT count(*) FROM rejects WHERE reason = 'null_position')::BIGINT AS position_dropped,
    (SELECT count(*) FROM rejects WHERE reason = 'null_goals_against')::BIGINT AS goals_against_dropped,
    (SELECT count(*) FROM rejects WHERE reason = 'null_games_played')::BIGINT AS games_played_dropped,
    (SELECT n FROM repaired)::BIGINT AS recomputed,
    (SELECT count(*) FROM clean WHERE position < 1 OR position > 30)::BIGINT AS bad_position,
    (SELECT count(*) FROM clean WHERE goals_against < 0)::BIGINT AS negative_ga,
    (SELECT count(*) FROM clean WHERE games_played <= 0)::BIGINT AS zero_games,
    (SELECT count(*) FROM clean WHERE season IS NULL OR season NOT BETWEEN 1990 AND 2025)::BIGINT AS unexpected_season,
    (SELECT count(*) FROM clean WHERE goals_against_is_outlier)::BIGINT AS outliers
