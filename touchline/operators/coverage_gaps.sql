-- Observed league x observed season pairs with no clean rows.
SELECT league_key, season FROM ({{coverage_matrix}}) WHERE teams = 0
