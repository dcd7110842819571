-- Lower triangle (with diagonal) of the Pearson matrix of ten metrics on rows complete in all of them.
WITH c AS (SELECT position::DOUBLE AS position, points::DOUBLE AS points, goals_against::DOUBLE AS goals_against, goals_for::DOUBLE AS goals_for, goals_against_avg::DOUBLE AS goals_against_avg, goal_diff::DOUBLE AS goal_diff, wins::DOUBLE AS wins, defensive_rank::DOUBLE AS defensive_rank, ga_vs_median::DOUBLE AS ga_vs_median, win_rate::DOUBLE AS win_rate FROM ({{feature_rows}}) WHERE position IS NOT NULL AND points IS NOT NULL AND goals_against IS NOT NULL AND goals_for IS NOT NULL AND goals_against_avg IS NOT NULL AND goal_diff IS NOT NULL AND wins IS NOT NULL AND defensive_rank IS NOT NULL AND ga_vs_median IS NOT NULL AND win_rate IS NOT NULL)
SELECT 'position' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(position) > 0 AND stddev_samp(position) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'points' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(points) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(points, position) / (stddev_samp(points) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'points' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(points) > 0 AND stddev_samp(points) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(goals_against) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_against, position) / (stddev_samp(goals_against) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(goals_against) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_against, points) / (stddev_samp(goals_against) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(goals_against) > 0 AND stddev_samp(goals_against) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_for' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(goals_for) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_for, position) / (stddev_samp(goals_for) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_for' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(goals_for) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_for, points) / (stddev_samp(goals_for) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_for' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(goals_for) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_for, goals_against) / (stddev_samp(goals_for) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_for' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(goals_for) > 0 AND stddev_samp(goals_for) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against_avg' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(goals_against_avg) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_against_avg, position) / (stddev_samp(goals_against_avg) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against_avg' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(goals_against_avg) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_against_avg, points) / (stddev_samp(goals_against_avg) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against_avg' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(goals_against_avg) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_against_avg, goals_against) / (stddev_samp(goals_against_avg) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against_avg' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(goals_against_avg) > 0 AND stddev_samp(goals_for) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goals_against_avg, goals_for) / (stddev_samp(goals_against_avg) * stddev_samp(goals_for)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goals_against_avg' AS metric_a, 'goals_against_avg' AS metric_b, CASE WHEN stddev_samp(goals_against_avg) > 0 AND stddev_samp(goals_against_avg) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goal_diff' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(goal_diff) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goal_diff, position) / (stddev_samp(goal_diff) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goal_diff' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(goal_diff) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goal_diff, points) / (stddev_samp(goal_diff) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goal_diff' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(goal_diff) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goal_diff, goals_against) / (stddev_samp(goal_diff) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goal_diff' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(goal_diff) > 0 AND stddev_samp(goals_for) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goal_diff, goals_for) / (stddev_samp(goal_diff) * stddev_samp(goals_for)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goal_diff' AS metric_a, 'goals_against_avg' AS metric_b, CASE WHEN stddev_samp(goal_diff) > 0 AND stddev_samp(goals_against_avg) > 0 THEN greatest(-1.0, least(1.0, covar_samp(goal_diff, goals_against_avg) / (stddev_samp(goal_diff) * stddev_samp(goals_against_avg)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'goal_diff' AS metric_a, 'goal_diff' AS metric_b, CASE WHEN stddev_samp(goal_diff) > 0 AND stddev_samp(goal_diff) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(wins, position) / (stddev_samp(wins) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(wins, points) / (stddev_samp(wins) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(wins, goals_against) / (stddev_samp(wins) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(goals_for) > 0 THEN greatest(-1.0, least(1.0, covar_samp(wins, goals_for) / (stddev_samp(wins) * stddev_samp(goals_for)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'goals_against_avg' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(goals_against_avg) > 0 THEN greatest(-1.0, least(1.0, covar_samp(wins, goals_against_avg) / (stddev_samp(wins) * stddev_samp(goals_against_avg)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'goal_diff' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(goal_diff) > 0 THEN greatest(-1.0, least(1.0, covar_samp(wins, goal_diff) / (stddev_samp(wins) * stddev_samp(goal_diff)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'wins' AS metric_a, 'wins' AS metric_b, CASE WHEN stddev_samp(wins) > 0 AND stddev_samp(wins) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, position) / (stddev_samp(defensive_rank) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, points) / (stddev_samp(defensive_rank) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, goals_against) / (stddev_samp(defensive_rank) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(goals_for) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, goals_for) / (stddev_samp(defensive_rank) * stddev_samp(goals_for)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'goals_against_avg' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(goals_against_avg) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, goals_against_avg) / (stddev_samp(defensive_rank) * stddev_samp(goals_against_avg)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'goal_diff' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(goal_diff) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, goal_diff) / (stddev_samp(defensive_rank) * stddev_samp(goal_diff)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'wins' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(wins) > 0 THEN greatest(-1.0, least(1.0, covar_samp(defensive_rank, wins) / (stddev_samp(defensive_rank) * stddev_samp(wins)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'defensive_rank' AS metric_a, 'defensive_rank' AS metric_b, CASE WHEN stddev_samp(defensive_rank) > 0 AND stddev_samp(defensive_rank) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, position) / (stddev_samp(ga_vs_median) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, points) / (stddev_samp(ga_vs_median) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, goals_against) / (stddev_samp(ga_vs_median) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(goals_for) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, goals_for) / (stddev_samp(ga_vs_median) * stddev_samp(goals_for)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'goals_against_avg' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(goals_against_avg) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, goals_against_avg) / (stddev_samp(ga_vs_median) * stddev_samp(goals_against_avg)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'goal_diff' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(goal_diff) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, goal_diff) / (stddev_samp(ga_vs_median) * stddev_samp(goal_diff)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'wins' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(wins) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, wins) / (stddev_samp(ga_vs_median) * stddev_samp(wins)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'defensive_rank' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(defensive_rank) > 0 THEN greatest(-1.0, least(1.0, covar_samp(ga_vs_median, defensive_rank) / (stddev_samp(ga_vs_median) * stddev_samp(defensive_rank)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'ga_vs_median' AS metric_a, 'ga_vs_median' AS metric_b, CASE WHEN stddev_samp(ga_vs_median) > 0 AND stddev_samp(ga_vs_median) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'position' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(position) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, position) / (stddev_samp(win_rate) * stddev_samp(position)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'points' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(points) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, points) / (stddev_samp(win_rate) * stddev_samp(points)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'goals_against' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(goals_against) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, goals_against) / (stddev_samp(win_rate) * stddev_samp(goals_against)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'goals_for' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(goals_for) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, goals_for) / (stddev_samp(win_rate) * stddev_samp(goals_for)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'goals_against_avg' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(goals_against_avg) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, goals_against_avg) / (stddev_samp(win_rate) * stddev_samp(goals_against_avg)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'goal_diff' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(goal_diff) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, goal_diff) / (stddev_samp(win_rate) * stddev_samp(goal_diff)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'wins' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(wins) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, wins) / (stddev_samp(win_rate) * stddev_samp(wins)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'defensive_rank' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(defensive_rank) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, defensive_rank) / (stddev_samp(win_rate) * stddev_samp(defensive_rank)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'ga_vs_median' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(ga_vs_median) > 0 THEN greatest(-1.0, least(1.0, covar_samp(win_rate, ga_vs_median) / (stddev_samp(win_rate) * stddev_samp(ga_vs_median)))) END AS r, count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'win_rate' AS metric_a, 'win_rate' AS metric_b, CASE WHEN stddev_samp(win_rate) > 0 AND stddev_samp(win_rate) > 0 THEN 1.0 END AS r, count(*)::BIGINT AS n FROM c
