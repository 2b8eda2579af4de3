-- The row count and control total of each table, with artists and tracks built from the export.
-- uses: artist_dimension_build as artists, track_dimension_build as tracks, silver_gold_refresh
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'bronze_artists', count(*), sum(monthly_listeners) FROM artists
    UNION ALL
    SELECT 'bronze_tracks', count(*), sum(popularity) FROM tracks
    UNION ALL
    SELECT 'bronze_chart_history', count(*), sum(streams) FROM chart_history
    UNION ALL
    SELECT 'bronze_streaming_events', count(*), sum(stream_count) FROM batch_events
    UNION ALL
    SELECT * FROM silver_gold_refresh
) AS written (table_name, row_count, total)
