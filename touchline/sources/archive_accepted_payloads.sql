-- The current payload of each key when it is accepted, exactly as landed.
SELECT payload_key, payload_id, file_name, fetched_at, body
FROM ({{payload_checks}}) WHERE is_current AND valid AND NOT api_error AND coalesce(has_table, false)
