-- API rows plus the file rows of league-seasons the API does not cover (typed, text kept).
WITH api AS ({{ingest_standings}}),
covered AS (SELECT DISTINCT league_key, season FROM api),
files AS (
    SELECT league_key, league_name, country, season::BIGINT AS season, season_label, team_id::BIGINT AS team_id, team_name,
        {{whole:position}} AS position, {{whole:points}} AS points, {{whole:is_champion}} AS is_champion,
        {{whole:is_top4}} AS is_top4, {{whole:games_played}} AS games_played, {{whole:wins}} AS wins,
        {{whole:draws}} AS draws, {{whole:losses}} AS losses, {{whole:goals_for}} AS goals_for,
        {{real:goals_for_avg}} AS goals_for_avg, {{whole:goals_against}} AS goals_against,
        {{whole:goal_diff}} AS goal_diff, {{real:goals_against_avg}} AS goals_against_avg,
        {{whole:goals_against_home}} AS goals_against_home, {{whole:goals_against_away}} AS goals_against_away,
        'file' AS source, row_id::BIGINT AS source_id
    FROM standings_raw r
    WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.league_key = r.league_key AND c.season = r.season)
)
SELECT * FROM files
UNION ALL
SELECT * EXCLUDE (payload_id, entry_index), 'api' AS source, payload_id AS source_id FROM api
