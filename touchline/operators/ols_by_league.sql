-- Per league with at least 5 complete rows: slope, intercept, r, r squared and p of points on goals against.
WITH fits AS (SELECT * FROM ({{ols_fits}}) WHERE scope <> 'ALL' AND n >= 5)
SELECT scope AS league_key, n, slope, intercept, r, r * r AS r_squared, {{p_value}} AS p FROM fits
