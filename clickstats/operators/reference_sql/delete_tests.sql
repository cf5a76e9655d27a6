-- Snapshot rows left after deleting the tests that ended without a winner
-- (plus an id that matches nothing).
WITH doomed AS (
    SELECT test_id FROM ab_test_results WHERE winner_variant IS NULL
    UNION SELECT 'no such test'
)
SELECT id, test_id, variant_id, impressions, clicks, ctr, recorded_at, arrival_seq
FROM ab_test_variant_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.test_id = s.test_id)
