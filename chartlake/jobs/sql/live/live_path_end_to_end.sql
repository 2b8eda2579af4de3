-- The summary of the stored events together with the accepted messages.
-- uses: player_events, live_ingest_stream
SELECT track_id, track_name, artist_name, region,
       count(*) FILTER (event_type = 'stream') AS stream_count,
       count(*) AS total_events,
       avg(stream_duration_sec) AS avg_duration_sec,
       max(event_timestamp) AS last_event
FROM (FROM player_events UNION ALL BY NAME FROM live_ingest_stream)
GROUP BY ALL
