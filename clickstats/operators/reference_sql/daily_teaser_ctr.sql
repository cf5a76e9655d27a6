-- Clicks, impressions and CTR per teaser and UTC day in 2022.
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
in_year AS (SELECT * FROM timed WHERE event_ts >= TIMESTAMP '2022-01-01' AND event_ts < TIMESTAMP '2023-01-01'),
counted AS (SELECT teaser_id, CAST(event_ts AS DATE) AS day, CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks, CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions FROM in_year  GROUP BY teaser_id, CAST(event_ts AS DATE))
SELECT *, CAST(((200 * clicks + impressions) // NULLIF(2 * impressions, 0)) AS DOUBLE) / 100 AS ctr FROM counted
