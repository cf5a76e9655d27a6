-- Rows per defect that silently changes the reports, and their share of all rows.
WITH parsed AS (
    SELECT *,
        regexp_extract(event_time,
            '^(\d{4}-\d{2}-\d{2})(?:( \d{2}:\d{2})|[ T](\d{2}:\d{2}:\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$',
            ['d', 'hm', 'hms', 'frac', 'z']) AS m
    FROM user_events
),
timed AS (
    SELECT user_id, teaser_id, event_type, event_time, device_type, country,
        CASE WHEN m.d <> '' THEN
            (try_cast(m.d || ' ' ||
                CASE WHEN m.hms <> '' THEN m.hms WHEN m.hm <> '' THEN trim(m.hm) || ':00' ELSE '00:00:00' END
                || left(m.frac, 7)
                || CASE WHEN m.z IN ('', 'Z') THEN '+00:00' ELSE m.z END
            AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
        END AS event_ts
    FROM parsed
),
flags AS (SELECT * FROM timed),
total AS (SELECT count(*) AS n FROM user_events),
repeats AS (
    SELECT coalesce(sum(n - 1), 0) AS n FROM (
        SELECT count(*) AS n FROM user_events
        GROUP BY user_id, teaser_id, event_type, event_time, device_type, country)
),
counts AS (
    SELECT 'null_user_id' AS defect, count(*) FILTER (WHERE user_id IS NULL) AS n FROM flags
    UNION ALL SELECT 'null_teaser_id', count(*) FILTER (WHERE teaser_id IS NULL) FROM flags
    UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE event_ts IS NULL) FROM flags
    UNION ALL SELECT 'other_type', count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('click', 'impression')) FROM flags
    UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM flags
    UNION ALL SELECT 'odd_country', count(*) FILTER (WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}')) FROM flags
    UNION ALL SELECT 'repeated_row', (SELECT n FROM repeats)
)
SELECT defect, CAST(counts.n AS BIGINT) AS rows,
    CASE WHEN total.n > 0 THEN CAST(counts.n AS DOUBLE) / total.n ELSE 0.0 END AS share
FROM counts, total
