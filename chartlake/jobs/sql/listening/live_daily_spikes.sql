-- The days on which a track's completed streams are three times its past week's daily mean.
-- uses: unique_player_events
WITH daily AS (
    SELECT track_id, event_timestamp::DATE AS event_date, count(*) AS completed_streams
    FROM unique_player_events
    WHERE event_type = 'stream' AND completed
    GROUP BY ALL
)
SELECT *, 7 * completed_streams / nullif(previous_week_streams, 0) AS spike_ratio
FROM (
    SELECT later.*, coalesce(sum(earlier.completed_streams), 0)::BIGINT AS previous_week_streams
    FROM daily later
    LEFT JOIN daily earlier
        ON earlier.track_id = later.track_id
       AND earlier.event_date BETWEEN later.event_date - 7 AND later.event_date - 1
    GROUP BY ALL
)
WHERE completed_streams >= 5 AND 7 * completed_streams >= 3 * previous_week_streams
