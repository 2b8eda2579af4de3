-- Listening per clock hour, track and region, each event once.
-- uses: unique_player_events
SELECT date_trunc('hour', event_timestamp) AS window_start, track_id, region,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'stream') AS stream_count,
       coalesce(sum(stream_duration_sec), 0)::BIGINT AS duration_sec
FROM unique_player_events
GROUP BY ALL
