-- Tracked league-seasons without any accepted payload, and whether their count fits a budget of 100.
WITH g AS ({{request_grid}}),
ok AS (SELECT DISTINCT payload_key FROM ({{payload_checks}}) WHERE valid AND NOT api_error AND coalesce(has_table, false)),
pending AS (SELECT * FROM g WHERE payload_key NOT IN (SELECT payload_key FROM ok))
SELECT league_id, season, payload_key, (SELECT count(*) FROM pending) <= 100 AS fits_budget FROM pending
