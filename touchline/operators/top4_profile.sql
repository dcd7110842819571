-- Per league, means of the top four's goals against, goals per game, win rate, points per game and rank.
SELECT league_key, avg(goals_against) AS avg_ga, avg(goals_against_avg) AS avg_ga_per_game,
    avg(win_rate) AS avg_win_rate, avg(points_per_game) AS avg_ppg, avg(defensive_rank) AS avg_def_rank
FROM ({{feature_rows}}) WHERE position <= 4 GROUP BY league_key
