-- Least-squares fits of points on goals against per league (and 'ALL'), with x range and median.
WITH f AS (SELECT league_key, goals_against AS gx, goals_against::DOUBLE AS x, points::DOUBLE AS y
           FROM ({{feature_rows}}) WHERE goals_against IS NOT NULL AND points IS NOT NULL),
scoped AS (SELECT league_key AS scope, * FROM f UNION ALL SELECT 'ALL' AS scope, * FROM f),
agg AS (
    SELECT scope, count(*) AS n, covar_samp(x, y) / nullif(var_samp(x), 0) AS slope0, avg(x) AS mx, avg(y) AS my,
        CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
             THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS r0,
        min(gx) AS x_min, max(gx) AS x_max, quantile_cont(x, 0.5) AS x_median
    FROM scoped GROUP BY scope
)
SELECT scope, n::BIGINT AS n,
    CASE WHEN slope0 IS NOT NULL AND x_max > x_min THEN slope0 END AS slope,
    CASE WHEN slope0 IS NOT NULL AND x_max > x_min THEN my - slope0 * mx END AS intercept,
    CASE WHEN slope0 IS NOT NULL AND x_max > x_min THEN r0 END AS r,
    x_min, x_max, x_median
FROM agg
