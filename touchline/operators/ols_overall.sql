-- One fit of points on goals against over all leagues.
WITH fits AS (SELECT * FROM ({{ols_fits}}) WHERE scope = 'ALL')
SELECT n, slope, intercept, r, r * r AS r_squared, {{p_value}} AS p FROM fits
