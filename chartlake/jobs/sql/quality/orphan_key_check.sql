-- The foreign key values that point to nothing.
SELECT source, missing_value, count(*) AS row_count
FROM (
    SELECT 'chart_history.track_id', track_id FROM chart_history ANTI JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'batch_events.track_id', track_id FROM batch_events ANTI JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'live_events.track_id', track_id FROM live_events ANTI JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'tracks.artist_id', artist_id FROM tracks ANTI JOIN artists USING (artist_id)
    UNION ALL
    SELECT 'live_events.artist_name', artist_name
    FROM live_events ANTI JOIN artists USING (artist_name)
) AS unmatched (source, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
