-- Per league box-plot figures of goals against: quartiles, whiskers within 1.5 IQR, fliers.
WITH f AS (SELECT league_key, goals_against AS v FROM ({{feature_rows}}) WHERE goals_against IS NOT NULL),
q AS (SELECT league_key, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM f GROUP BY league_key),
w AS (SELECT f.league_key,
        min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM f JOIN q USING (league_key) GROUP BY f.league_key)
SELECT q.league_key, n::BIGINT AS n, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
    whisker_low::BIGINT AS whisker_low, whisker_high::BIGINT AS whisker_high,
    (SELECT count(*) FROM f WHERE f.league_key = q.league_key AND (v < whisker_low OR v > whisker_high))::BIGINT AS fliers
FROM q JOIN w USING (league_key)
