-- Per league, seasons pooled: Spearman's rho of defensive rank and position, with p-value.
WITH f AS (SELECT league_key, defensive_rank::DOUBLE AS x, position::DOUBLE AS y
           FROM ({{feature_rows}}) WHERE defensive_rank IS NOT NULL AND position IS NOT NULL),
ranked AS (
    SELECT league_key,
        (rank() OVER (PARTITION BY league_key ORDER BY x)
         + count(*) OVER (PARTITION BY league_key ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS rx,
        (rank() OVER (PARTITION BY league_key ORDER BY y)
         + count(*) OVER (PARTITION BY league_key ORDER BY y RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS ry
    FROM f
),
agg AS (
    SELECT league_key, count(*) AS n,
        CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
             THEN greatest(-1.0, least(1.0, covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)))) END AS r
    FROM ranked GROUP BY league_key HAVING count(*) >= 10
),
tested AS (SELECT *, {{p_value}} AS p FROM agg)
SELECT league_key, round_even(r * 1000, 0) / 1000 AS spearman_rho, round_even(p * 10000, 0) / 10000 AS p_value,
    coalesce(p < 0.05, false) AS significant,
    CASE WHEN round_even(p * 10000, 0) / 10000 < 0.01 THEN '**'
         WHEN round_even(p * 10000, 0) / 10000 < 0.05 THEN '*' ELSE 'ns' END AS marker,
    n::BIGINT AS n
FROM tested
