-- Per region: the live measures of all events, and the size of their summary and compacted store.
-- uses: all_events, gold_weekly_rankings
WITH compacted AS (
    FROM all_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id NULLS FIRST) = 1
)
SELECT region,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'stream') AS live_streams_today,
       count(*) FILTER (event_type = 'stream' AND completed) AS live_stream_spike,
       count(*) FILTER (event_type = 'stream'
                        AND track_id IN (SELECT track_id FROM gold_weekly_rankings))
           AS charting_streams,
       count(DISTINCT (track_id, track_name, artist_name)) AS summary_rows,
       max(event_timestamp) AS last_event,
       (SELECT count(*) FROM compacted WHERE region IS NOT DISTINCT FROM all_events.region)
           AS compacted_events
FROM all_events
GROUP BY region
