-- Every landed payload with its parse checks: valid JSON, API error, first standings table,
-- entry count, body season, and whether it is the current payload of its key.
SELECT p.*,
    json_valid(body) AS valid,
    CASE WHEN json_valid(body) THEN
        coalesce((json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0)
              OR (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0), false)
    END AS api_error,
    CASE WHEN json_valid(body) THEN json_type(body, '$.response[0].league.standings[0]') = 'ARRAY' END AS has_table,
    CASE WHEN json_valid(body) AND json_type(body, '$.response[0].league.standings[0]') = 'ARRAY'
         THEN json_array_length(body, '$.response[0].league.standings[0]') END AS entries,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.response[0].league.season') AS BIGINT) END AS body_season,
    row_number() OVER (PARTITION BY payload_key ORDER BY fetched_at DESC, payload_id DESC) = 1 AS is_current
FROM payloads p
