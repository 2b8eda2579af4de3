-- The row count and control total of each silver and gold table.
-- uses: silver_artists, silver_tracks, silver_chart_history, silver_streaming_events
-- uses: gold_artist_performance, gold_genre_trends, gold_weekly_rankings, gold_rising_tracks
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'silver_artists', count(*), sum(monthly_listeners) FROM silver_artists
    UNION ALL
    SELECT 'silver_tracks', count(*), sum(popularity) FROM silver_tracks
    UNION ALL
    SELECT 'silver_chart_history', count(*), sum(streams) FROM silver_chart_history
    UNION ALL
    SELECT 'silver_streaming_events', count(*), sum(stream_count) FROM silver_streaming_events
    UNION ALL
    SELECT 'gold_artist_performance', count(*), sum(total_streams) FROM gold_artist_performance
    UNION ALL
    SELECT 'gold_genre_trends', count(*), sum(total_streams) FROM gold_genre_trends
    UNION ALL
    SELECT 'gold_weekly_rankings', count(*), sum(streams) FROM gold_weekly_rankings
    UNION ALL
    SELECT 'gold_rising_tracks', count(*), sum(total_streams) FROM gold_rising_tracks
) AS written (table_name, row_count, total)
