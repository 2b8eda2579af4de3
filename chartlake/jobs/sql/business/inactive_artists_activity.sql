-- Inactive charting artists with their streams in the week up to the default run date.
-- uses: artist_chart_rows, player_events
WITH played AS (
    SELECT artist_id, count(DISTINCT event_id) AS plays
    FROM player_events JOIN tracks USING (track_id)
    WHERE event_type = 'stream' AND event_timestamp::DATE BETWEEN '2025-07-01' AND '2025-07-07'
    GROUP BY ALL
)
SELECT artist_id, artist_name, months_since_release,
       sum(streams)::BIGINT AS total_streams,
       max(week_date) AS last_chart_week,
       coalesce(plays, 0) AS recent_live_streams
FROM artist_chart_rows LEFT JOIN played USING (artist_id)
WHERE months_since_release >= 12
GROUP BY ALL
