-- First-write and latest-write times and new writes, per test and per variant.
WITH envelopes AS (
    SELECT batch_id, arrival_seq, received_at,
        CASE WHEN json_valid(envelope) THEN CAST(envelope AS JSON) END AS env
    FROM deliveries
),
record_lists AS (
    SELECT batch_id, arrival_seq, received_at, json_extract(env, '$.Records') AS recs,
        json_array_length(env, '$.Records') AS n
    FROM envelopes
    WHERE json_type(env) = 'OBJECT' AND json_type(env, '$.Records') = 'ARRAY'
),
records AS (
    SELECT batch_id, arrival_seq, received_at, CAST(pos AS INTEGER) AS record_pos,
        json_extract(recs, '$[' || pos || ']') AS rec
    FROM record_lists, LATERAL (SELECT unnest(range(CAST(n AS BIGINT))) AS pos)
),
extracted AS (
    SELECT *,
        CASE
            WHEN json_type(rec) IS DISTINCT FROM 'OBJECT'
              OR json_type(rec, '$.Sns') IS DISTINCT FROM 'OBJECT'
              OR json_type(rec, '$.Sns.Message') IS NULL THEN 'malformed_record'
            WHEN json_type(rec, '$.Sns.Message') <> 'VARCHAR' THEN 'wrong_type'
        END AS extract_error
    FROM records
),
bodies AS (
    SELECT *, CASE WHEN extract_error IS NULL THEN json_extract_string(rec, '$.Sns.Message') END AS body
    FROM extracted
),
decoded AS (
    SELECT *,
        CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS payload,
        CASE WHEN body IS NOT NULL AND NOT json_valid(body) THEN 'invalid_json' END AS decode_error
    FROM bodies
),
shaped AS (
    SELECT *,
        CASE
            WHEN payload IS NULL THEN NULL
            WHEN json_type(payload) IN ('NULL', 'BOOLEAN', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'wrong_type'
            WHEN json_type(payload, '$.test_id') IS NULL THEN 'missing_test_id'
            WHEN json_type(payload, '$.variants') IS NULL THEN 'missing_variants'
            WHEN json_type(payload, '$.variants') <> 'ARRAY' OR json_array_length(payload, '$.variants') < 2
                THEN 'too_few_variants'
        END AS shape_error
    FROM decoded
),
variant_items AS (
    SELECT s.batch_id, s.record_pos, CAST(pos AS INTEGER) AS variant_pos,
        json_extract(s.payload, '$.variants[' || pos || ']') AS v
    FROM shaped s, LATERAL (SELECT unnest(range(CAST(json_array_length(s.payload, '$.variants') AS BIGINT))) AS pos)
    WHERE s.payload IS NOT NULL AND s.shape_error IS NULL
),
variant_fields AS (
    SELECT batch_id, record_pos, variant_pos, json_type(v) AS kind,
        json_type(v, '$.id') AS id_t, json_extract_string(v, '$.id') AS id_s,
        json_type(v, '$.views') AS views_t, json_extract_string(v, '$.views') AS views_s,
        json_type(v, '$.clicks') AS clicks_t, json_extract_string(v, '$.clicks') AS clicks_s
    FROM variant_items
),
variant_numbers AS (
    SELECT *,
        CASE WHEN id_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN trunc(try_cast(id_s AS DECIMAL(38,6))) WHEN id_t = 'BOOLEAN' THEN CASE WHEN id_s = 'true' THEN 1 ELSE 0 END WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_extract(id_s, '^\s*([+-]?[0-9]+)\s*$', 1) AS DECIMAL(38,0)) END AS id_exact, CASE WHEN views_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN trunc(try_cast(views_s AS DECIMAL(38,6))) WHEN views_t = 'BOOLEAN' THEN CASE WHEN views_s = 'true' THEN 1 ELSE 0 END WHEN views_t = 'VARCHAR' AND regexp_full_match(views_s, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_extract(views_s, '^\s*([+-]?[0-9]+)\s*$', 1) AS DECIMAL(38,0)) END AS views_exact, CASE WHEN clicks_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN trunc(try_cast(clicks_s AS DECIMAL(38,6))) WHEN clicks_t = 'BOOLEAN' THEN CASE WHEN clicks_s = 'true' THEN 1 ELSE 0 END WHEN clicks_t = 'VARCHAR' AND regexp_full_match(clicks_s, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_extract(clicks_s, '^\s*([+-]?[0-9]+)\s*$', 1) AS DECIMAL(38,0)) END AS clicks_exact,
        CASE WHEN views_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN trunc(try_cast(views_s AS DOUBLE)) WHEN views_t = 'BOOLEAN' THEN CASE WHEN views_s = 'true' THEN 1.0 ELSE 0.0 END WHEN views_t = 'VARCHAR' AND regexp_full_match(views_s, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_extract(views_s, '^\s*([+-]?[0-9]+)\s*$', 1) AS DOUBLE) END AS views_dbl, CASE WHEN clicks_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN trunc(try_cast(clicks_s AS DOUBLE)) WHEN clicks_t = 'BOOLEAN' THEN CASE WHEN clicks_s = 'true' THEN 1.0 ELSE 0.0 END WHEN clicks_t = 'VARCHAR' AND regexp_full_match(clicks_s, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_extract(clicks_s, '^\s*([+-]?[0-9]+)\s*$', 1) AS DOUBLE) END AS clicks_dbl,
        (views_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'BOOLEAN') OR (views_t = 'VARCHAR' AND regexp_full_match(views_s, '\s*[+-]?[0-9]+\s*'))) AS views_ok, (clicks_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'BOOLEAN') OR (clicks_t = 'VARCHAR' AND regexp_full_match(clicks_s, '\s*[+-]?[0-9]+\s*'))) AS clicks_ok
    FROM variant_fields
),
variant_checks AS (
    SELECT batch_id, record_pos, variant_pos,
        try_cast(id_exact AS BIGINT) AS id, try_cast(views_exact AS BIGINT) AS views,
        try_cast(clicks_exact AS BIGINT) AS clicks,
        CASE
            WHEN kind IN ('NULL', 'BOOLEAN', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'wrong_type'
            WHEN id_t IS NULL THEN 'missing_variant_id'
            WHEN views_t IS NULL OR clicks_t IS NULL THEN 'missing_counter'
            WHEN views_t IN ('NULL', 'ARRAY', 'OBJECT') THEN 'wrong_type'
            WHEN NOT views_ok THEN 'bad_counter'
            WHEN clicks_t IN ('NULL', 'ARRAY', 'OBJECT') THEN 'wrong_type'
            WHEN NOT clicks_ok THEN 'bad_counter'
            WHEN coalesce(views_exact < 0, views_dbl < 0) OR coalesce(clicks_exact < 0, clicks_dbl < 0) THEN 'negative_counter'
            WHEN CASE WHEN views_exact IS NOT NULL AND clicks_exact IS NOT NULL THEN clicks_exact > views_exact
                      ELSE clicks_dbl > views_dbl END THEN 'clicks_exceed_views'
        END AS error
    FROM variant_numbers
),
per_record_checks AS (
    SELECT batch_id, record_pos,
        arg_min(error, variant_pos) FILTER (WHERE error IS NOT NULL) AS variant_error,
        min(variant_pos) FILTER (WHERE error IS NOT NULL) AS error_index,
        bool_and(id IS NOT NULL AND views IS NOT NULL AND clicks IS NOT NULL) AS storable
    FROM variant_checks GROUP BY batch_id, record_pos
),
assessed AS (
    SELECT s.*, c.variant_error, c.error_index, c.storable,
        json_type(payload, '$.test_id') AS test_id_t,
        json_type(payload, '$.content_id') AS content_t,
        json_type(payload, '$.msg_timestamp') AS time_t,
        json_extract_string(payload, '$.msg_timestamp') AS time_s
    FROM shaped s LEFT JOIN per_record_checks c USING (batch_id, record_pos)
),
timed AS (
    SELECT *,
        CASE WHEN time_t = 'VARCHAR' AND regexp_full_match(time_s, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN
            try_cast(
                regexp_extract(time_s, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                regexp_extract(time_s, '[ T](\d{2}:\d{2}:\d{2})', 1) ||
                left(regexp_extract(time_s, ':\d{2}(\.\d+)', 1), 7) ||
                CASE WHEN regexp_extract(time_s, '([+-]\d{2}:\d{2})$', 1) <> ''
                     THEN regexp_extract(time_s, '([+-]\d{2}:\d{2})$', 1) ELSE '+00:00' END
            AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS msg_timestamp
    FROM assessed
),
verdicts AS (
    SELECT *,
        coalesce(extract_error, decode_error, shape_error, variant_error,
            CASE WHEN test_id_t IN ('NULL', 'ARRAY', 'OBJECT')
                   OR content_t IN ('NULL', 'ARRAY', 'OBJECT')
                   OR NOT storable
                   OR NOT (time_t IS NULL OR time_t = 'NULL' OR msg_timestamp IS NOT NULL)
                 THEN 'constraint_violation' END) AS error
    FROM timed
),
decided AS (
    SELECT *, error IS NULL AS accepted,
        CASE WHEN error IS NULL THEN json_extract_string(payload, '$.test_id') END AS test_id,
        CASE WHEN test_id_t = 'VARCHAR' THEN json_extract_string(payload, '$.test_id') END AS test_id_text
    FROM verdicts
),
distinct_ctrs AS (
    SELECT c.batch_id, c.record_pos, c.id AS variant_id,
        CASE WHEN c.views > 0 THEN CAST(c.clicks AS DOUBLE) / c.views ELSE 0.0 END AS ctr
    FROM variant_checks c JOIN decided d USING (batch_id, record_pos)
    WHERE d.accepted
    QUALIFY row_number() OVER (PARTITION BY c.batch_id, c.record_pos, c.id ORDER BY c.variant_pos DESC) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, record_pos ORDER BY ctr DESC, variant_id DESC) AS r
    FROM distinct_ctrs
),
winners AS (
    SELECT t.batch_id, t.record_pos,
        CASE WHEN t.ctr > 0 AND t.ctr >= coalesce(s.ctr, 0.0) * 1.2 THEN t.variant_id END AS winner_variant
    FROM ranked t LEFT JOIN ranked s ON s.batch_id = t.batch_id AND s.record_pos = t.record_pos AND s.r = 2
    WHERE t.r = 1
),
accepted_rows AS (
    SELECT d.batch_id, d.record_pos, d.arrival_seq, d.received_at, d.test_id,
        coalesce(json_extract_string(d.payload, '$.content_id'), '') AS test_name,
        d.msg_timestamp AS evaluated_at, w.winner_variant, CAST(d.payload AS VARCHAR) AS raw_payload
    FROM decided d JOIN winners w USING (batch_id, record_pos)
    WHERE d.accepted
),
result_writes AS (
    SELECT test_id, 0 AS phase, arrival_seq, -1 AS record_pos, test_name,
        CAST(evaluated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS evaluated_at, winner_variant, raw_payload,
        CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_time,
        CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS write_time
    FROM ab_test_results
    UNION ALL
    SELECT test_id, 1, arrival_seq, record_pos, test_name, evaluated_at, winner_variant, raw_payload,
        CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP), CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP)
    FROM accepted_rows
),
merged_results AS (
    SELECT test_id, test_name, evaluated_at, winner_variant, raw_payload,
        first_value(first_time) OVER (PARTITION BY test_id ORDER BY phase, arrival_seq, record_pos) AS created_at,
        write_time AS updated_at, arrival_seq
    FROM result_writes
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY phase DESC, arrival_seq DESC, record_pos DESC) = 1
),
snapshot_new AS (
    SELECT d.batch_id, d.record_pos, d.arrival_seq, d.received_at, d.test_id, c.id AS variant_id,
        c.views AS impressions, c.clicks,
        CASE WHEN c.views > 0 THEN CAST(
            (CAST(c.clicks AS HUGEINT) * 1000000 // c.views
             + CASE WHEN 2 * (CAST(c.clicks AS HUGEINT) * 1000000 % c.views) > c.views
                      OR (2 * (CAST(c.clicks AS HUGEINT) * 1000000 % c.views) = c.views
                          AND (CAST(c.clicks AS HUGEINT) * 1000000 // c.views) % 2 = 1) THEN 1 ELSE 0 END)
            AS DECIMAL(38,0)) / 1000000 ELSE 0 END AS ctr_raw
    FROM variant_checks c JOIN decided d USING (batch_id, record_pos)
    WHERE d.accepted
    QUALIFY row_number() OVER (PARTITION BY c.batch_id, c.record_pos, c.id ORDER BY c.variant_pos DESC) = 1
),
snapshot_rows_out AS (
    SELECT batch_id, record_pos, arrival_seq, received_at, test_id, variant_id, impressions, clicks,
        CAST(ctr_raw AS DECIMAL(10,6)) AS ctr
    FROM snapshot_new
),
snapshot_writes AS (
    SELECT test_id, variant_id, 0 AS phase, arrival_seq, -1 AS record_pos, impressions, clicks, ctr,
        CAST(recorded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_time, id AS prior_id
    FROM ab_test_variant_snapshots
    UNION ALL
    SELECT test_id, variant_id, 1, arrival_seq, record_pos, impressions, clicks, ctr,
        CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP), NULL
    FROM snapshot_rows_out
),
merged_snapshots AS (
    SELECT
        coalesce(max(prior_id) OVER (PARTITION BY test_id, variant_id),
            CAST(('0x' || substr(sha256(concat_ws(':', CAST(length(test_id) AS VARCHAR), test_id, CAST(variant_id AS VARCHAR))), 1, 15)) AS BIGINT)) AS id,
        test_id, variant_id, impressions, clicks, ctr,
        first_value(first_time) OVER (PARTITION BY test_id, variant_id ORDER BY phase, arrival_seq, record_pos) AS recorded_at,
        arrival_seq
    FROM snapshot_writes
    QUALIFY row_number() OVER (PARTITION BY test_id, variant_id ORDER BY phase DESC, arrival_seq DESC, record_pos DESC) = 1
)
SELECT r.test_id, CAST(NULL AS BIGINT) AS variant_id, coalesce(CAST(p.created_at AT TIME ZONE 'UTC' AS TIMESTAMP), n.first_write) AS first_write, coalesce(n.last_write, CAST(p.updated_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_write, CAST(coalesce(n.writes, 0) AS BIGINT) AS writes FROM merged_results r LEFT JOIN ab_test_results p USING (test_id) LEFT JOIN (SELECT test_id, arg_min(CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP), (arrival_seq, record_pos)) AS first_write, arg_max(CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP), (arrival_seq, record_pos)) AS last_write, count(*) AS writes FROM accepted_rows GROUP BY test_id) n USING (test_id) UNION ALL SELECT s.test_id, s.variant_id, coalesce(CAST(p.recorded_at AT TIME ZONE 'UTC' AS TIMESTAMP), n.first_write), n.last_write, CAST(coalesce(n.writes, 0) AS BIGINT) FROM merged_snapshots s LEFT JOIN ab_test_variant_snapshots p USING (test_id, variant_id) LEFT JOIN (SELECT test_id, variant_id, arg_min(CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP), (arrival_seq, record_pos)) AS first_write, arg_max(CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP), (arrival_seq, record_pos)) AS last_write, count(*) AS writes FROM snapshot_rows_out GROUP BY test_id, variant_id) n USING (test_id, variant_id)
