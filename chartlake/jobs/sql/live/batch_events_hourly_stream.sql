-- The play counts per date, hour, region and source.
-- uses: silver_streaming_events
SELECT event_date, hour_of_day, region, source,
       count(*) AS event_rows, sum(stream_count)::BIGINT AS total_streams
FROM silver_streaming_events
GROUP BY ALL
