-- Flat raw standings rows from the current accepted payload of each tracked league-season request.
WITH counted AS (
    SELECT p.payload_id, p.payload_key, p.fetched_at, p.body, p.season, l.league_key, l.league_name, l.country
    FROM payloads p JOIN leagues l ON l.league_id = p.league_id
    WHERE l.tracked AND p.season BETWEEN 2019 AND 2025
),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_key ORDER BY fetched_at DESC, payload_id DESC) AS k
                   FROM counted) WHERE k = 1
),
ok AS (
    SELECT * FROM cur
    WHERE json_valid(body)
      AND NOT coalesce((json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0)
                    OR (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0), false)
      AND json_type(body, '$.response[0].league.standings[0]') = 'ARRAY'
),
entries AS (
    SELECT ok.*, i - 1 AS entry_index, json_extract(body, '$.response[0].league.standings[0][' || (i - 1) || ']') AS e
    FROM ok, range(1, json_array_length(body, '$.response[0].league.standings[0]')::BIGINT + 1) t(i)
),
vals AS (
    SELECT *,
        TRY_CAST(e ->> '$.rank' AS BIGINT) AS position,
        coalesce(TRY_CAST(e ->> '$.all.played' AS BIGINT), 0) AS gp,
        coalesce(TRY_CAST(e ->> '$.all.goals.for' AS BIGINT), 0) AS gf,
        coalesce(TRY_CAST(e ->> '$.all.goals.against' AS BIGINT), 0) AS ga
    FROM entries
)
SELECT league_key, league_name, country, season::BIGINT AS season,
    season || '/' || lpad(((season + 1) % 100)::VARCHAR, 2, '0') AS season_label,
    TRY_CAST(e ->> '$.team.id' AS BIGINT) AS team_id, e ->> '$.team.name' AS team_name,
    position, TRY_CAST(e ->> '$.points' AS BIGINT) AS points,
    CASE WHEN position <= 1 THEN 1 ELSE 0 END::BIGINT AS is_champion,
    CASE WHEN position <= 4 THEN 1 ELSE 0 END::BIGINT AS is_top4,
    gp AS games_played,
    coalesce(TRY_CAST(e ->> '$.all.win' AS BIGINT), 0) AS wins,
    coalesce(TRY_CAST(e ->> '$.all.draw' AS BIGINT), 0) AS draws,
    coalesce(TRY_CAST(e ->> '$.all.lose' AS BIGINT), 0) AS losses,
    gf AS goals_for,
    CASE WHEN gp <> 0 THEN round_even(gf::DOUBLE / gp * 1000, 0) / 1000 END AS goals_for_avg,
    ga AS goals_against,
    coalesce(TRY_CAST(e ->> '$.goalsDiff' AS BIGINT), 0) AS goal_diff,
    CASE WHEN gp <> 0 THEN round_even(ga::DOUBLE / gp * 1000, 0) / 1000 END AS goals_against_avg,
    coalesce(TRY_CAST(e ->> '$.home.goals.against' AS BIGINT), 0) AS goals_against_home,
    coalesce(TRY_CAST(e ->> '$.away.goals.against' AS BIGINT), 0) AS goals_against_away,
    payload_id::BIGINT AS payload_id, entry_index::BIGINT AS entry_index
FROM vals
