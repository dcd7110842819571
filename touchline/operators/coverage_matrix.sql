-- Rows per observed league x observed season of the clean standings, zero-filled.
WITH c AS (SELECT * FROM ({{clean_standings}}) WHERE season IS NOT NULL),
grid AS (SELECT l.league_key, s.season FROM (SELECT DISTINCT league_key FROM c) l, (SELECT DISTINCT season FROM c) s)
SELECT g.league_key, g.season, count(c.row_id)::BIGINT AS teams
FROM grid g LEFT JOIN c ON c.league_key = g.league_key AND c.season = g.season
GROUP BY g.league_key, g.season
