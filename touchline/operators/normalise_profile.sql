-- Top-four profile metrics scaled to 0-1 across leagues, higher is better on every axis.
WITH p AS ({{top4_profile}}),
b AS (SELECT min(avg_ga) a0, max(avg_ga) a1, min(avg_ga_per_game) b0, max(avg_ga_per_game) b1,
             min(avg_win_rate) c0, max(avg_win_rate) c1, min(avg_ppg) d0, max(avg_ppg) d1,
             min(avg_def_rank) e0, max(avg_def_rank) e1 FROM p)
SELECT league_key,
    CASE WHEN avg_ga IS NULL THEN NULL WHEN a1 - a0 > 0 THEN 1 - (avg_ga - a0) / (a1 - a0) ELSE 0.5 END AS avg_ga,
    CASE WHEN avg_ga_per_game IS NULL THEN NULL WHEN b1 - b0 > 0 THEN 1 - (avg_ga_per_game - b0) / (b1 - b0) ELSE 0.5 END AS avg_ga_per_game,
    CASE WHEN avg_win_rate IS NULL THEN NULL WHEN c1 - c0 > 0 THEN (avg_win_rate - c0) / (c1 - c0) ELSE 0.5 END AS avg_win_rate,
    CASE WHEN avg_ppg IS NULL THEN NULL WHEN d1 - d0 > 0 THEN (avg_ppg - d0) / (d1 - d0) ELSE 0.5 END AS avg_ppg,
    CASE WHEN avg_def_rank IS NULL THEN NULL WHEN e1 - e0 > 0 THEN 1 - (avg_def_rank - e0) / (e1 - e0) ELSE 0.5 END AS avg_def_rank
FROM p, b
