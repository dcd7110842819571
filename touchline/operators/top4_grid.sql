-- Per league, observed season labels x positions 1-4 with the first row's goals against and team label.
WITH f AS ({{feature_rows}}),
slots AS (SELECT DISTINCT league_key, season_label, p AS position FROM f, range(1, 5) t(p)),
firsts AS (
    SELECT league_key, season_label, position, goals_against, team_name
    FROM (SELECT *, row_number() OVER (PARTITION BY league_key, season_label, position ORDER BY loaded_at, row_id) AS k
          FROM f WHERE position BETWEEN 1 AND 4)
    WHERE k = 1
)
SELECT s.league_key, s.season_label, s.position::BIGINT AS position,
    coalesce(firsts.goals_against, 0)::BIGINT AS goals_against, coalesce(substring(firsts.team_name, 1, 12), '') AS team_label
FROM slots s LEFT JOIN firsts
  ON firsts.league_key = s.league_key AND firsts.season_label = s.season_label AND firsts.position = s.position
