-- Uses: selection_tests
SELECT * FROM selection_tests WHERE status_passes AND state_passes AND category_passes
