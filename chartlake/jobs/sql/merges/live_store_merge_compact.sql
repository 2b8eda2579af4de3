-- Per day, the stored events and those that queued messages add, each event once.
-- uses: player_events, live_ingest_stream
WITH merged AS (
    SELECT *
    FROM (
        SELECT event_id, event_timestamp, NULL AS message_id FROM player_events
        UNION ALL
        SELECT event_id, event_timestamp, message_id FROM live_ingest_stream
    )
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id NULLS FIRST) = 1
)
SELECT event_timestamp::DATE AS event_date,
       count(*) - count(message_id) AS stored_events,
       count(message_id) AS added_events,
       min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event
FROM merged
GROUP BY ALL
