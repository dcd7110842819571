-- Per league: titles by the champion's defensive and attack rank, and how closely each rank follows the position.
WITH f AS (
    SELECT *, CASE WHEN goals_for IS NOT NULL THEN rank() OVER (PARTITION BY league_key, season ORDER BY goals_for DESC NULLS LAST) END AS attack_rank
    FROM ({{feature_rows}}) WHERE season IS NOT NULL
),
champ AS (
    SELECT * FROM f WHERE position = 1
    QUALIFY row_number() OVER (PARTITION BY league_key, season ORDER BY loaded_at, row_id) = 1
),
complete AS (SELECT * FROM f WHERE defensive_rank IS NOT NULL AND attack_rank IS NOT NULL AND position IS NOT NULL),
ranked AS (
    SELECT league_key,
        rank() OVER (PARTITION BY league_key ORDER BY defensive_rank)
            + (count(*) OVER (PARTITION BY league_key, defensive_rank) - 1) / 2.0 AS d,
        rank() OVER (PARTITION BY league_key ORDER BY attack_rank) + (count(*) OVER (PARTITION BY league_key, attack_rank) - 1) / 2.0 AS a,
        rank() OVER (PARTITION BY league_key ORDER BY position) + (count(*) OVER (PARTITION BY league_key, position) - 1) / 2.0 AS p
    FROM complete
),
rho AS (
    SELECT league_key,
        CASE WHEN count(*) >= 10 AND min(d) < max(d) AND min(p) < max(p) THEN corr(d, p) END AS rho_defence,
        CASE WHEN count(*) >= 10 AND min(a) < max(a) AND min(p) < max(p) THEN corr(a, p) END AS rho_attack
    FROM ranked GROUP BY league_key
)
SELECT champ.league_key, count(*) AS titles,
    count(*) FILTER (WHERE defensive_rank = 1 AND attack_rank = 1) AS both_best,
    count(*) FILTER (WHERE defensive_rank = 1 AND attack_rank > 1) AS defence_only,
    count(*) FILTER (WHERE defensive_rank > 1 AND attack_rank = 1) AS attack_only,
    count(*) FILTER (WHERE defensive_rank > 1 AND attack_rank > 1) AS neither,
    count(*) FILTER (WHERE attack_rank IS NULL) AS unknown,
    avg(defensive_rank) AS avg_def_rank, avg(attack_rank) AS avg_attack_rank,
    any_value(rho_defence) AS rho_defence, any_value(rho_attack) AS rho_attack
FROM champ LEFT JOIN rho ON rho.league_key = champ.league_key
GROUP BY champ.league_key
