-- Raw standings typed as the cleaning job does: text trimmed of Unicode white
-- space, whole numbers (12, ' 12 ', 12.0) parsed, everything else NULL; rates as
-- doubles with NaN as NULL. DuckDB dialect, over a view named standings_raw.
SELECT
    row_id, source_file, ingest_seq, loaded_at,
    regexp_replace(league_key, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS league_key,
    regexp_replace(league_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS league_name,
    regexp_replace(country, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS country,
    CAST(season AS BIGINT) AS season,
    regexp_replace(season_label, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS season_label,
    CAST(team_id AS BIGINT) AS team_id,
    regexp_replace(team_name, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS team_name,
    {{whole:position}} AS position,
    {{whole:points}} AS points,
    {{whole:is_champion}} AS is_champion,
    {{whole:is_top4}} AS is_top4,
    {{whole:games_played}} AS games_played,
    {{whole:wins}} AS wins,
    {{whole:draws}} AS draws,
    {{whole:losses}} AS losses,
    {{whole:goals_for}} AS goals_for,
    {{real:goals_for_avg}} AS goals_for_avg,
    {{whole:goals_against}} AS goals_against,
    {{whole:goal_diff}} AS goal_diff,
    {{real:goals_against_avg}} AS goals_against_avg,
    {{whole:goals_against_home}} AS goals_against_home,
    {{whole:goals_against_away}} AS goals_against_away
FROM standings_raw
