-- The stored result table, unchanged, when the state already exists.
SELECT test_id, test_name, evaluated_at, winner_variant, raw_payload, created_at, updated_at, arrival_seq FROM ab_test_results
