-- Clean standings: keep the first row per (league_key, season, team_id) in load
-- order, drop rows missing a critical column, repair the goals-against average,
-- z-score goals against within the league-season and score completeness.
WITH typed AS ({{typed_standings}}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY league_key, season, team_id ORDER BY loaded_at, row_id) AS copy_no
    FROM typed
),
kept AS (
    SELECT * EXCLUDE (copy_no, goals_against_avg),
        CASE WHEN goals_against_avg IS NULL AND games_played > 0
             THEN round_even(goals_against::DOUBLE / games_played * 1000, 0) / 1000
             ELSE goals_against_avg END AS goals_against_avg,
        (goals_against_avg IS NULL AND games_played > 0) AS repaired
    FROM ranked
    WHERE copy_no = 1 AND team_name IS NOT NULL AND position IS NOT NULL
      AND goals_against IS NOT NULL AND games_played IS NOT NULL
),
scored AS (
    SELECT *,
        avg(goals_against) OVER (PARTITION BY league_key, season) AS g_mean,
        stddev_samp(goals_against) OVER (PARTITION BY league_key, season) AS g_sd
    FROM kept
)
SELECT row_id, league_key, league_name, country, season, season_label, team_id, team_name,
    position, points, is_champion, is_top4, games_played, wins, draws, losses,
    goals_for, goals_for_avg, goals_against, goal_diff, goals_against_avg,
    goals_against_home, goals_against_away,
    CASE WHEN g_sd > 0 THEN (goals_against - g_mean) / g_sd ELSE 0.0 END AS goals_against_zscore,
    abs(CASE WHEN g_sd > 0 THEN (goals_against - g_mean) / g_sd ELSE 0.0 END) > 3 AS goals_against_is_outlier,
    round_even(((position IS NOT NULL)::INT + (points IS NOT NULL)::INT + (games_played IS NOT NULL)::INT
        + (goals_for IS NOT NULL)::INT + (goals_against IS NOT NULL)::INT
        + (goals_against_avg IS NOT NULL)::INT) / 6.0 * 100, 0) / 100 AS completeness_score
FROM scored
