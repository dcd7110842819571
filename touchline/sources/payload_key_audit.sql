-- Each payload's key and file name against its request, and its body's season.
WITH c AS ({{payload_checks}})
SELECT payload_id,
    md5('standings{"league": ' || league_id || ', "season": ' || season || '}') AS expected_key,
    coalesce(payload_key = md5('standings{"league": ' || league_id || ', "season": ' || season || '}'), false) AS key_ok,
    coalesce(file_name = 'cache/' || payload_key || '.json', false) AS file_ok,
    body_season, coalesce(body_season = season, false) AS season_ok
FROM c
