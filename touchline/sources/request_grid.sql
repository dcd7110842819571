-- Every tracked league x season 2019-2025, with league attributes and the request's payload key.
SELECT league_id::BIGINT AS league_id, league_key, league_name, country, league_order::BIGINT AS league_order,
    s.season::BIGINT AS season, md5('standings{"league": ' || league_id || ', "season": ' || s.season || '}') AS payload_key
FROM leagues, range(2019, 2026) s(season) WHERE tracked
