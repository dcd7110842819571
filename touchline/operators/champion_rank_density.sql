-- Gaussian kernel density of champions' defensive ranks at 100 points, with min, median and max.
WITH v AS (SELECT champion_def_rank::DOUBLE AS v FROM ({{hypothesis_summary}}) WHERE champion_def_rank IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS min_rank, max(v) AS max_rank,
             quantile_cont(v, 0.5) AS median_rank FROM v),
g AS (SELECT s.*, i, min_rank + i * (max_rank - min_rank) / 99.0 AS x, sd * pow(n::DOUBLE, -0.2) AS h
      FROM s, range(0, 100) t(i) WHERE n >= 2 AND sd > 0)
SELECT i::BIGINT AS point_index, x,
    sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h)) / sqrt(2 * pi())) / (any_value(n) * any_value(h)) AS density,
    any_value(min_rank) AS min_rank, any_value(median_rank) AS median_rank, any_value(max_rank) AS max_rank
FROM g, v GROUP BY i, x
