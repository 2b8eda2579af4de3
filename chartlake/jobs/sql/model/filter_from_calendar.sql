-- The live measures per region on the default run date.
-- uses: player_events
SELECT region,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'stream') AS live_streams_today,
       count(*) FILTER (event_type = 'stream' AND completed) AS live_stream_spike
FROM player_events
WHERE event_timestamp::DATE = DATE '2025-07-07'
GROUP BY ALL
