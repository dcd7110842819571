-- Five stratified, unshuffled folds over complete cases in saved order (league, team, season, row).
WITH c AS (
    SELECT row_id, league_key, team_id, season, is_top4::BIGINT AS is_top4 FROM ({{feature_rows}})
    WHERE goals_against IS NOT NULL AND goals_against_avg IS NOT NULL AND defensive_rank IS NOT NULL
      AND ga_vs_median IS NOT NULL AND is_top4 IS NOT NULL
),
o AS (SELECT *, row_number() OVER (ORDER BY league_key NULLS LAST, team_id NULLS LAST, season NULLS LAST, row_id NULLS LAST) - 1 AS g FROM c),
cls AS (SELECT is_top4, count(*) AS n, min(g) AS first_g FROM o GROUP BY is_top4),
blk AS (SELECT *, coalesce(sum(n) OVER (ORDER BY first_g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS a FROM cls),
cnt AS (SELECT is_top4, i AS fold,
        greatest(floor((a + n - i + 4) / 5), 0) - greatest(floor((a - i + 4) / 5), 0) AS k FROM blk, range(0, 5) t(i)),
bnd AS (SELECT is_top4, fold, sum(k) OVER (PARTITION BY is_top4 ORDER BY fold) AS hi FROM cnt),
p AS (SELECT *, row_number() OVER (PARTITION BY is_top4 ORDER BY g) - 1 AS pos FROM o)
SELECT p.row_id, p.is_top4, (SELECT count(*) FROM bnd WHERE bnd.is_top4 = p.is_top4 AND bnd.hi <= p.pos)::BIGINT AS fold
FROM p
