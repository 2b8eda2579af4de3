-- Each market's dominant genre, trending entries and live streams of the past week.
-- uses: dominant_genre_by_region, trending_chart_entries, unique_player_events
WITH trending AS (
    SELECT region, count(*) AS entries, first(track_id ORDER BY rank, track_id) AS track_id
    FROM trending_chart_entries
    GROUP BY region
), played AS (
    SELECT region, track_id, count(*) AS streams
    FROM unique_player_events
    WHERE event_type = 'stream' AND event_timestamp::DATE BETWEEN '2025-07-01' AND '2025-07-07'
    GROUP BY ALL
), live AS (
    SELECT region, sum(streams) AS total,
           first(track_id ORDER BY streams DESC, track_id) AS track_id
    FROM played
    GROUP BY region
)
SELECT region, first_week, last_week, genre_by_streams AS dominant_genre,
       coalesce(trending.entries, 0) AS trending_entries,
       trending.track_id AS top_trending_track_id,
       DATE '2025-07-01' AS first_live_day,
       DATE '2025-07-07' AS last_live_day,
       coalesce(live.total, 0)::BIGINT AS live_streams,
       live.track_id AS top_live_track_id
FROM markets
LEFT JOIN dominant_genre_by_region USING (region)
LEFT JOIN trending USING (region)
LEFT JOIN live USING (region)
