SELECT customer_id, timezone('UTC', event_timestamp)::DATE AS event_date, event_type,
       count(DISTINCT event_id) AS event_count, max(event_timestamp) AS last_seen
FROM stream_events
WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL
