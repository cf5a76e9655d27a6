-- Report A over the events loaded from the CSV exports.
WITH cleaned AS (
    SELECT file_name, line_no,
        CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
             ELSE regexp_replace(line, '\r$', '') END AS text
    FROM export_lines
),
split AS (
    SELECT file_name, line_no, text,
        regexp_extract_all(';' || text, ';((?:"(?:[^"]|"")*(?:"|$))?[^;]*)', 1) AS fields
    FROM cleaned
),
valued AS (
    SELECT file_name, line_no, text, list_transform(fields, lambda f:
        CASE WHEN starts_with(f, '"') THEN
            replace(regexp_extract(f, '^"((?:[^"]|"")*)(?:"|$)(.*)$', 1), '""', '"') || regexp_extract(f, '^"((?:[^"]|"")*)(?:"|$)(.*)$', 2)
        ELSE f END) AS vals
    FROM split
),
headers AS (SELECT file_name, vals AS header FROM valued WHERE line_no = 1),
bound AS (
    SELECT v.file_name, v.line_no, v.vals, h.header
    FROM valued v JOIN headers h USING (file_name)
    WHERE v.line_no > 1 AND v.text <> ''
),
loaded AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(nullif(vals[list_position(header, 'user_id')], ''), '[+-]?[0-9]+')
             THEN try_cast(vals[list_position(header, 'user_id')] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(nullif(vals[list_position(header, 'teaser_id')], ''), '[+-]?[0-9]+')
             THEN try_cast(vals[list_position(header, 'teaser_id')] AS BIGINT) END AS teaser_id,
        nullif(vals[list_position(header, 'event_type')], '') AS event_type,
        nullif(vals[list_position(header, 'timestamp')], '') AS event_time,
        nullif(vals[list_position(header, 'device_type')], '') AS device_type,
        nullif(vals[list_position(header, 'country')], '') AS country
    FROM bound
),
parsed AS (
    SELECT *,
        regexp_extract(event_time,
            '^(\d{4}-\d{2}-\d{2})(?:( \d{2}:\d{2})|[ T](\d{2}:\d{2}:\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$',
            ['d', 'hm', 'hms', 'frac', 'z']) AS m
    FROM loaded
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
counted AS (SELECT teaser_id, CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks, CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions FROM in_year  GROUP BY teaser_id)
SELECT *, CAST(((200 * clicks + impressions) // NULLIF(2 * impressions, 0)) AS DOUBLE) / 100 AS ctr FROM counted
