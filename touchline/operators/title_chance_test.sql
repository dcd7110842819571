-- Does the best defence win more titles than chance? The number of hits under chance is
-- built up title by title: each one shifts a part of the distribution by one hit.
WITH f AS (SELECT * FROM ({{feature_rows}}) WHERE season IS NOT NULL),
best AS (SELECT league_key, season, avg((defensive_rank = 1)::INT) AS chance FROM f GROUP BY ALL),
titles AS (
    SELECT s.league_key, chance, coalesce(champion_def_rank = 1, false) AS hit
    FROM ({{hypothesis_summary}}) s JOIN best ON best.league_key = s.league_key AND best.season = s.season
),
scoped AS (SELECT league_key AS scope, chance, hit FROM titles UNION ALL SELECT 'ALL', chance, hit FROM titles),
counted AS (
    SELECT scope, count(*) AS titles, count(*) FILTER (WHERE hit) AS hits, sum(chance) AS expected,
        list_reduce(list([1 - chance, chance]), lambda d, c: list_transform(
            range(1, len(d) + 2), lambda k: coalesce(d[k], 0) * c[1] + CASE WHEN k > 1 THEN d[k - 1] * c[2] ELSE 0 END)) AS dist
    FROM scoped GROUP BY scope
),
tested AS (SELECT *, CASE WHEN hits = 0 THEN 1 ELSE list_sum(dist[hits + 1:]) END AS p FROM counted)
SELECT scope, titles, hits, expected, CASE WHEN p < 1e-9 THEN 0 ELSE p END AS p_value, p < 0.05 AS significant FROM tested
