-- Feature rows of the league with the most feature rows (ties by key).
WITH f AS (SELECT * EXCLUDE (loaded_at) FROM ({{feature_rows}})),
pick AS (SELECT league_key FROM f GROUP BY league_key ORDER BY count(*) DESC, league_key LIMIT 1)
SELECT f.* FROM f JOIN pick USING (league_key)
