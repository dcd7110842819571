-- Every name of each team over files and API answers, and the one of its latest listing.
WITH named AS (
    SELECT team_id, regexp_replace(team_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS team_name,
        CASE WHEN season BETWEEN 1990 AND 2025 THEN season END AS season, source, source_id
    FROM ({{upsert_raw_standings}}) WHERE team_id IS NOT NULL
),
latest AS (
    SELECT team_id, team_name AS current_name FROM named WHERE team_name <> ''
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY season DESC NULLS LAST, source, source_id DESC, encode(team_name)) = 1
)
SELECT team_id, team_name, count(*) AS listings, min(season) AS first_season, max(season) AS last_season,
    team_name = current_name AS is_current, current_name
FROM named JOIN latest USING (team_id) WHERE team_name <> ''
GROUP BY ALL
