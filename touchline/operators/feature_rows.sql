-- Feature rows with their load time: defensive rank, median gap, tie-averaged percentile rank, the
-- champion's defensive rank, per-game rates, defensive efficiency and the
-- year-on-year change in goals against. DuckDB dialect.
WITH clean AS ({{clean_standings}}),
c AS (
    SELECT clean.*, r.loaded_at
    FROM clean JOIN standings_raw r ON r.row_id = clean.row_id
),
f1 AS (
    SELECT *,
        rank() OVER (PARTITION BY league_key, season ORDER BY goals_against) AS defensive_rank,
        count(*) OVER (PARTITION BY league_key, season ORDER BY goals_against
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
        count(*) OVER (PARTITION BY league_key, season) AS group_rows,
        quantile_cont(goals_against, 0.5) OVER (PARTITION BY league_key, season) AS group_median,
        CASE WHEN games_played <> 0
             THEN round_even(points::DOUBLE / games_played * 1000, 0) / 1000 END AS points_per_game,
        CASE WHEN games_played <> 0
             THEN round_even(wins::DOUBLE / games_played * 1000, 0) / 1000 END AS win_rate
    FROM c
),
f2 AS (
    SELECT *,
        min(goals_against_avg) OVER g AS gaa_lo, max(goals_against_avg) OVER g AS gaa_hi,
        min(win_rate) OVER g AS wr_lo, max(win_rate) OVER g AS wr_hi
    FROM f1 WINDOW g AS (PARTITION BY league_key, season)
),
champ AS (
    SELECT league_key, season, defensive_rank AS champion_def_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY league_key, season
                                       ORDER BY loaded_at, row_id) AS n
          FROM f1 WHERE position = 1)
    WHERE n = 1
),
f3 AS (
    SELECT f2.*, champ.champion_def_rank,
        CASE WHEN goals_against_avg IS NULL THEN NULL
             WHEN gaa_hi - gaa_lo > 0 THEN (goals_against_avg - gaa_lo) / (gaa_hi - gaa_lo)
             ELSE 0.5 END AS mm_gaa,
        CASE WHEN win_rate IS NULL THEN NULL
             WHEN wr_hi - wr_lo > 0 THEN (win_rate - wr_lo) / (wr_hi - wr_lo)
             ELSE 0.5 END AS mm_wr,
        CASE WHEN f2.team_id IS NOT NULL THEN
            f2.goals_against - lag(f2.goals_against) OVER (
                PARTITION BY f2.league_key, f2.team_id ORDER BY f2.season NULLS LAST, f2.row_id)
        END AS ga_change_yoy
    FROM f2 LEFT JOIN champ
      ON champ.league_key = f2.league_key AND champ.season IS NOT DISTINCT FROM f2.season
)
SELECT row_id, league_key, league_name, country, season, season_label, team_id, team_name,
    position, points, is_champion, is_top4, games_played, wins, draws, losses,
    goals_for, goals_for_avg, goals_against, goal_diff, goals_against_avg,
    goals_against_home, goals_against_away, goals_against_zscore, goals_against_is_outlier,
    completeness_score,
    defensive_rank::BIGINT AS defensive_rank,
    CASE WHEN defensive_rank = 1 THEN 1 ELSE 0 END::BIGINT AS is_best_defence,
    round_even((goals_against - group_median) * 100, 0) / 100 AS ga_vs_median,
    round_even((defensive_rank + upto) / 2.0 / group_rows * 1000, 0) / 1000 AS ga_pct_rank,
    champion_def_rank::BIGINT AS champion_def_rank,
    CASE WHEN champion_def_rank = 1 THEN 1 ELSE 0 END::BIGINT AS champion_had_best_def,
    points_per_game, win_rate,
    round_even((0.5 * (1 - mm_gaa) + 0.5 * mm_wr) * 1000, 0) / 1000 AS def_efficiency,
    ga_change_yoy::BIGINT AS ga_change_yoy,
    loaded_at
FROM f3
