-- Volume, rejects and delay of the message queue per five minutes.
-- uses: live_ingest_stream
SELECT time_bucket(INTERVAL 5 MINUTES, timezone('UTC', received_at)) AS window_start,
       count(*) AS messages,
       count(*) FILTER (delay IS NULL) AS rejected,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 10) AS fresh,
       count(*) FILTER (delay > 10) AS late,
       max(delay) AS max_delay_sec
FROM (
    SELECT received_at, (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS delay
    FROM live_messages LEFT JOIN live_ingest_stream USING (message_id)
)
GROUP BY ALL
