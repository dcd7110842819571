-- Per league over the merged standings: the team with most titles, the longest run of
-- titles, and the best defence's share of titles with and without that team.
WITH merged_rows AS ({{merged_standings}}),
standings_raw AS (SELECT * FROM merged_rows),
f AS (SELECT * FROM ({{feature_rows}}) WHERE season IS NOT NULL AND position = 1),
titles AS (
    SELECT * FROM (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY league_key, season ORDER BY loaded_at, row_id) = 1)
    WHERE team_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY season) AS place FROM titles
),
started AS (
    SELECT *, coalesce(lag(team_id) OVER (PARTITION BY league_key ORDER BY season) <> team_id, true)::INT AS starts FROM numbered
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY league_key ORDER BY season) AS run FROM started),
longest AS (
    SELECT league_key, max(n) AS longest_run FROM (SELECT league_key, count(*) AS n FROM runs GROUP BY league_key, run) GROUP BY league_key
),
top AS (
    SELECT league_key, team_id AS top_team_id, count(*) AS top_team_titles FROM titles GROUP BY league_key, team_id
    QUALIFY row_number() OVER (PARTITION BY league_key ORDER BY count(*) DESC, team_id) = 1
)
SELECT league_key, count(*) AS titles, count(DISTINCT team_id) AS champions, any_value(top_team_id) AS top_team_id,
    any_value(top_team_titles) AS top_team_titles, any_value(longest_run) AS longest_run,
    100.0 * avg((defensive_rank = 1)::INT) AS pct_rank1,
    100.0 * avg((defensive_rank = 1)::INT) FILTER (WHERE team_id <> top_team_id) AS pct_rank1_others
FROM titles JOIN longest USING (league_key) JOIN top USING (league_key)
GROUP BY league_key
