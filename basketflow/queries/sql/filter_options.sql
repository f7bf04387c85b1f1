-- Uses: selection_tests
SELECT *, row_number() OVER (PARTITION BY filter_id, facet ORDER BY value)::INT AS position
FROM (
    SELECT filter_id, 'status' AS facet, status AS value FROM selection_tests
    UNION SELECT filter_id, 'state', state FROM selection_tests WHERE status_passes
    UNION SELECT filter_id, 'category', category FROM selection_tests WHERE status_passes AND state_passes
)
WHERE value IS NOT NULL
