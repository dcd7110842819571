-- Per league: rows usable for rank correlation and a line fit, titles, and whether each is enough.
WITH f AS ({{feature_rows}}),
c AS (SELECT league_key,
        count(*) FILTER (WHERE defensive_rank IS NOT NULL AND position IS NOT NULL) AS n_rank,
        count(*) FILTER (WHERE goals_against IS NOT NULL AND points IS NOT NULL) AS n_fit
      FROM f GROUP BY league_key),
t AS (SELECT league_key, count(*) AS n_titles FROM ({{hypothesis_summary}}) GROUP BY league_key)
SELECT c.league_key, n_rank::BIGINT AS n_rank, n_fit::BIGINT AS n_fit, coalesce(n_titles, 0)::BIGINT AS n_titles,
    n_rank >= 10 AS spearman_ok, n_fit >= 5 AS ols_ok, coalesce(n_titles, 0) >= 2 AS trend_ok
FROM c LEFT JOIN t USING (league_key)
