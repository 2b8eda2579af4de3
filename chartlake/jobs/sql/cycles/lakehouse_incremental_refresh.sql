-- The artists' performance over the merged tables, with their rising tracks and current entries.
-- uses: artist_reports_upsert as artists, track_catalog_upsert as tracks
-- uses: chart_history_upsert as chart_history, silver_artists_next_week as silver_artists
-- uses: gold_artist_performance, gold_rising_tracks, gold_weekly_rankings
SELECT *,
       (SELECT count(*) FROM gold_rising_tracks JOIN tracks USING (track_id)
        WHERE tracks.artist_id = artist.artist_id) AS rising_tracks,
       (SELECT count(*) FROM gold_weekly_rankings JOIN tracks USING (track_id)
        WHERE tracks.artist_id = artist.artist_id) AS current_entries
FROM gold_artist_performance AS artist
