-- Every landed payload, accepted or rejected with the first reason that applies.
WITH c AS ({{payload_checks}})
SELECT payload_id, payload_key,
    (valid AND NOT api_error AND coalesce(has_table, false) AND is_current) AS accepted,
    CASE WHEN NOT valid THEN 'malformed' WHEN api_error THEN 'api_error'
         WHEN NOT coalesce(has_table, false) THEN 'wrong_shape' WHEN NOT is_current THEN 'superseded' END AS reason,
    entries::BIGINT AS entries
FROM c
