-- Feature rows complete in the classifier's inputs and target, as doubles.
SELECT row_id, goals_against::DOUBLE AS goals_against, goals_against_avg::DOUBLE AS goals_against_avg,
    defensive_rank::DOUBLE AS defensive_rank, ga_vs_median::DOUBLE AS ga_vs_median, is_top4::DOUBLE AS is_top4
FROM ({{feature_rows}})
WHERE goals_against IS NOT NULL AND goals_against_avg IS NOT NULL AND defensive_rank IS NOT NULL
  AND ga_vs_median IS NOT NULL AND is_top4 IS NOT NULL
