-- The totals of the live events per track, names and region.
-- uses: player_events
SELECT track_id, track_name, artist_name, region,
       count(*) FILTER (event_type = 'stream') AS stream_count,
       count(*) AS total_events,
       avg(stream_duration_sec) AS avg_duration_sec,
       max(event_timestamp) AS last_event
FROM player_events
GROUP BY ALL
