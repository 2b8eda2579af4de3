-- The stored live events with their time in UTC and a boolean completion flag.
SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp, completed <> 0 AS completed)
FROM live_events
