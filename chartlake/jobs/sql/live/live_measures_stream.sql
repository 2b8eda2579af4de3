-- Streams and completed streams per day and region.
-- uses: player_events
SELECT event_timestamp::DATE AS event_date, region,
       count(*) AS live_streams,
       count(*) FILTER (completed) AS completed_streams
FROM player_events
WHERE event_type = 'stream'
GROUP BY ALL
