-- Per fold and classifier feature: mean and population std (1 when 0) of the other folds' rows.
WITH folds AS ({{stratified_folds}}),
f AS (SELECT x.goals_against::DOUBLE AS goals_against, x.goals_against_avg::DOUBLE AS goals_against_avg,
             x.defensive_rank::DOUBLE AS defensive_rank, x.ga_vs_median::DOUBLE AS ga_vs_median, folds.fold
      FROM ({{feature_rows}}) x JOIN folds USING (row_id)),
long AS (UNPIVOT f ON goals_against, goals_against_avg, defensive_rank, ga_vs_median INTO NAME feature VALUE v),
t AS (SELECT i AS fold, feature, avg(v) AS mean, stddev_pop(v) AS sd FROM long, range(0, 5) r(i) WHERE long.fold <> i GROUP BY i, feature)
SELECT fold::BIGINT AS fold, feature, mean, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM t
