-- The live measures per region for main-genre tracks on the German or Swedish chart.
-- uses: player_events, gold_weekly_rankings
SELECT region AS event_region,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'stream') AS live_streams_today,
       count(*) FILTER (event_type = 'stream' AND completed) AS live_stream_spike
FROM player_events
WHERE track_id IN (
    SELECT track_id
    FROM gold_weekly_rankings
    WHERE region IN ('Germany', 'Sweden') AND track_genre IN ('pop', 'dance', 'hip-hop', 'rock')
)
GROUP BY ALL
