-- The headline figures of the gold tables, each worked out anew for every chart Monday.
-- uses: silver_chart_history, silver_artists
WITH runs AS (
    SELECT DISTINCT week_date AS run_date FROM silver_chart_history WHERE isodow(week_date) = 1
), seen AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_date ORDER BY week_date DESC) AS recency
    FROM runs JOIN silver_chart_history ON week_date <= run_date
), known AS (
    FROM seen JOIN tracks USING (track_id)
), owned AS (
    SELECT *, round((run_date - latest_release_date) / 30, 1) >= 12 AS is_inactive
    FROM known JOIN silver_artists USING (artist_id)
), performance AS (
    SELECT run_date, artist_id, is_inactive, sum(streams) AS streams,
           (2000 * count(*) FILTER (is_rising) + count(*)) // (2 * count(*)) / 10 AS momentum
    FROM owned
    GROUP BY ALL
), rising AS (
    SELECT run_date, track_id, sum(streams) AS streams
    FROM owned
    WHERE is_rising AND danceability >= 0.7 AND is_inactive
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT run_date, by_artist.*, by_track.*, by_entry.*
FROM runs,
     (SELECT count(*) AS charting_artists, coalesce(sum(streams), 0)::BIGINT AS total_streams,
             avg(momentum) AS avg_momentum_score, count(*) FILTER (is_inactive) AS inactive_artists
      FROM performance WHERE run_date = runs.run_date) AS by_artist,
     (SELECT count(*) AS rising_tracks_count, coalesce(sum(streams), 0)::BIGINT AS rising_streams
      FROM rising WHERE run_date = runs.run_date) AS by_track,
     (SELECT count(*) FILTER (recency = 1) AS ranking_rows,
             count(*) FILTER (recency = 1 AND is_top10) AS top_10_tracks,
             count(DISTINCT (track_genre, region, week_date)) AS genre_trend_rows,
             coalesce(sum(streams), 0)::BIGINT AS genre_streams
      FROM known WHERE run_date = runs.run_date AND recency <= 4) AS by_entry
