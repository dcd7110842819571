-- Count, mean, sample std, min, exact quartiles and max of each numeric clean column.
WITH c AS ({{clean_standings}}),
long AS (UNPIVOT (SELECT * EXCLUDE (row_id, league_key, league_name, country, season_label, team_name, goals_against_is_outlier)
                  REPLACE (season::DOUBLE AS season) FROM c)
         ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v)::BIGINT AS count, avg(v::DOUBLE) AS mean,
    CASE WHEN count(v) >= 2 THEN stddev_samp(v::DOUBLE) END AS std, min(v::DOUBLE) AS min,
    quantile_cont(v::DOUBLE, 0.25) AS q25, quantile_cont(v::DOUBLE, 0.5) AS median,
    quantile_cont(v::DOUBLE, 0.75) AS q75, max(v::DOUBLE) AS max
FROM long GROUP BY column_name
