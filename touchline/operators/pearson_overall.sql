-- Pearson r of goals against and points over all complete feature rows, with r squared and p.
WITH f AS (SELECT goals_against::DOUBLE AS x, points::DOUBLE AS y FROM ({{feature_rows}})
           WHERE goals_against IS NOT NULL AND points IS NOT NULL),
agg AS (SELECT count(*) AS n,
        CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
             THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS r
        FROM f)
SELECT n::BIGINT AS n, r, r * r AS r_squared, {{p_value}} AS p FROM agg
