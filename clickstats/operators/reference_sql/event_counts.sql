-- Clicks, impressions, other events and all events per teaser, all years.
SELECT teaser_id,
    CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
    CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
    CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('click', 'impression')) AS BIGINT) AS other_events,
    CAST(count(*) AS BIGINT) AS events
FROM user_events
GROUP BY teaser_id
