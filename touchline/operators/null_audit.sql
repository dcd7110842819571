-- Null count and percentage of each typed raw standings column that has any.
WITH typed AS ({{typed_standings}}),
long AS (UNPIVOT (SELECT
        count(*) - count(row_id) AS row_id, count(*) - count(source_file) AS source_file,
        count(*) - count(ingest_seq) AS ingest_seq, count(*) - count(loaded_at) AS loaded_at,
        count(*) - count(league_key) AS league_key, count(*) - count(league_name) AS league_name,
        count(*) - count(country) AS country, count(*) - count(season) AS season,
        count(*) - count(season_label) AS season_label, count(*) - count(team_id) AS team_id,
        count(*) - count(team_name) AS team_name, count(*) - count(position) AS position,
        count(*) - count(points) AS points, count(*) - count(is_champion) AS is_champion,
        count(*) - count(is_top4) AS is_top4, count(*) - count(games_played) AS games_played,
        count(*) - count(wins) AS wins, count(*) - count(draws) AS draws,
        count(*) - count(losses) AS losses, count(*) - count(goals_for) AS goals_for,
        count(*) - count(goals_for_avg) AS goals_for_avg, count(*) - count(goals_against) AS goals_against,
        count(*) - count(goal_diff) AS goal_diff, count(*) - count(goals_against_avg) AS goals_against_avg,
        count(*) - count(goals_against_home) AS goals_against_home,
        count(*) - count(goals_against_away) AS goals_against_away,
        count(*) AS total_rows
    FROM typed) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::BIGINT AS null_count,
    round_even(null_count * 100.0 / total_rows * 100, 0) / 100 AS null_pct
FROM long WHERE null_count > 0
