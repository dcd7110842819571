-- Champion goals against by season for leagues with two or more titles.
WITH s AS ({{hypothesis_summary}}),
ok AS (SELECT league_key FROM s GROUP BY league_key HAVING count(*) >= 2)
SELECT league_key, season, season_label, champion_ga,
    regexp_extract(champion_name, '(\S+)\s*$', 1) AS short_name
FROM s WHERE league_key IN (SELECT league_key FROM ok)
