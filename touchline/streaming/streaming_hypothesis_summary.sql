-- Title summary of the ingested payload rows, as the streaming job keeps it:
-- the batch summary with load order (fetched_at, payload_id, entry_index) in
-- place of (loaded_at, row_id). Each league-season's rows come from its one
-- current payload, so ordering by payload and entry index gives that order
-- inside every group. DuckDB dialect.
WITH standings_raw AS (
    SELECT row_number() OVER (ORDER BY payload_id, entry_index)::BIGINT AS row_id,
        'api' AS source_file, entry_index AS ingest_seq, TIMESTAMP '2000-01-01' AS loaded_at,
        league_key, league_name, country, season, season_label, team_id, team_name,
        position::VARCHAR AS position, points::VARCHAR AS points,
        is_champion::VARCHAR AS is_champion, is_top4::VARCHAR AS is_top4,
        games_played::VARCHAR AS games_played, wins::VARCHAR AS wins, draws::VARCHAR AS draws,
        losses::VARCHAR AS losses, goals_for::VARCHAR AS goals_for,
        goals_for_avg::VARCHAR AS goals_for_avg, goals_against::VARCHAR AS goals_against,
        goal_diff::VARCHAR AS goal_diff, goals_against_avg::VARCHAR AS goals_against_avg,
        goals_against_home::VARCHAR AS goals_against_home, goals_against_away::VARCHAR AS goals_against_away
    FROM ({{ingest_standings}})
)
SELECT * FROM ({{hypothesis_summary}})
