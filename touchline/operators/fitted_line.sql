-- Predicted points at 100 evenly spaced goals-against values and at the median, per fitted scope.
WITH fits AS (SELECT * FROM ({{ols_fits}}) WHERE slope IS NOT NULL AND (scope = 'ALL' OR n >= 5)),
pts AS (SELECT fits.*, i FROM fits, range(0, 101) t(i))
SELECT scope, i::BIGINT AS point_index,
    CASE WHEN i < 100 THEN x_min + i * ((x_max - x_min)::DOUBLE / 99.0) ELSE x_median END AS x,
    intercept + slope * (CASE WHEN i < 100 THEN x_min + i * ((x_max - x_min)::DOUBLE / 99.0) ELSE x_median END) AS y_hat
FROM pts
