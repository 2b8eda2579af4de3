-- Every chart row that reaches an artist through its track.
-- uses: silver_chart_history, silver_artists
SELECT chart.*, artist.*
FROM silver_chart_history chart
JOIN tracks USING (track_id)
JOIN silver_artists artist USING (artist_id)
