-- Rows of the state tables that break their not-null, key or reference rules.
WITH nulls AS (
    SELECT 'ab_test_results' AS table_name, col AS key_value, n AS rows FROM (
        SELECT 'test_id' AS col, count(*) FILTER (WHERE test_id IS NULL) AS n FROM ab_test_results
        UNION ALL SELECT 'test_name', count(*) FILTER (WHERE test_name IS NULL) FROM ab_test_results
        UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM ab_test_results
        UNION ALL SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM ab_test_results
    )
    UNION ALL
    SELECT 'ab_test_variant_snapshots', col, n FROM (
        SELECT 'id' AS col, count(*) FILTER (WHERE id IS NULL) AS n FROM ab_test_variant_snapshots
        UNION ALL SELECT 'test_id', count(*) FILTER (WHERE test_id IS NULL) FROM ab_test_variant_snapshots
        UNION ALL SELECT 'variant_id', count(*) FILTER (WHERE variant_id IS NULL) FROM ab_test_variant_snapshots
        UNION ALL SELECT 'impressions', count(*) FILTER (WHERE impressions IS NULL) FROM ab_test_variant_snapshots
        UNION ALL SELECT 'clicks', count(*) FILTER (WHERE clicks IS NULL) FROM ab_test_variant_snapshots
        UNION ALL SELECT 'ctr', count(*) FILTER (WHERE ctr IS NULL) FROM ab_test_variant_snapshots
        UNION ALL SELECT 'recorded_at', count(*) FILTER (WHERE recorded_at IS NULL) FROM ab_test_variant_snapshots
    )
),
violations AS (
    SELECT table_name, 'null_required' AS rule, key_value, rows FROM nulls WHERE rows > 0
    UNION ALL
    SELECT 'ab_test_results', 'duplicate_key', test_id, count(*)
    FROM ab_test_results WHERE test_id IS NOT NULL GROUP BY test_id HAVING count(*) > 1
    UNION ALL
    SELECT 'ab_test_variant_snapshots', 'duplicate_key', CAST(id AS VARCHAR), count(*)
    FROM ab_test_variant_snapshots WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'ab_test_variant_snapshots', 'duplicate_key', test_id || '|' || CAST(variant_id AS VARCHAR), count(*)
    FROM ab_test_variant_snapshots WHERE test_id IS NOT NULL AND variant_id IS NOT NULL
    GROUP BY test_id, variant_id HAVING count(*) > 1
    UNION ALL
    SELECT 'ab_test_variant_snapshots', 'orphan', s.test_id, count(*)
    FROM ab_test_variant_snapshots s
    WHERE s.test_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ab_test_results r WHERE r.test_id = s.test_id)
    GROUP BY s.test_id
)
SELECT table_name, rule, key_value, CAST(rows AS BIGINT) AS rows FROM violations
