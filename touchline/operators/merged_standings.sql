-- The raw standings after merging API rows into them, as a raw table in load order: the
-- file rows by (loaded_at, row_id), then the API rows by (payload_id, entry_index).
-- API league-seasons replace the file rows of the same league and season. DuckDB dialect.
WITH api AS ({{ingest_standings}}),
covered AS (SELECT DISTINCT league_key, season FROM api),
merged AS (
    SELECT 0 AS src, loaded_at AS t, row_id AS o1, 0 AS o2,
        league_key, league_name, country, season, season_label, team_id, team_name,
        position, points, is_champion, is_top4, games_played, wins, draws, losses,
        goals_for, goals_for_avg, goals_against, goal_diff, goals_against_avg,
        goals_against_home, goals_against_away
    FROM standings_raw r
    WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.league_key = r.league_key AND c.season = r.season)
    UNION ALL
    SELECT 1, NULL, payload_id, entry_index,
        league_key, league_name, country, season, season_label, team_id, team_name,
        position::VARCHAR, points::VARCHAR, is_champion::VARCHAR, is_top4::VARCHAR,
        games_played::VARCHAR, wins::VARCHAR, draws::VARCHAR, losses::VARCHAR,
        goals_for::VARCHAR, goals_for_avg::VARCHAR, goals_against::VARCHAR, goal_diff::VARCHAR,
        goals_against_avg::VARCHAR, goals_against_home::VARCHAR, goals_against_away::VARCHAR
    FROM api
)
SELECT row_number() OVER (ORDER BY src, t, o1, o2)::BIGINT AS row_id,
    CASE WHEN src = 0 THEN 'file' ELSE 'api' END AS source_file, o2 AS ingest_seq,
    TIMESTAMP '2000-01-01' AS loaded_at, * EXCLUDE (src, t, o1, o2)
FROM merged
