-- Accuracy of always predicting the more common top-four class on the classifier's rows.
SELECT count(*)::BIGINT AS n, greatest(avg(is_top4), 1 - avg(is_top4)) AS baseline FROM ({{analysis_complete_cases}})
