-- Per artist, what lies on the listed paths to the genre trends.
-- uses: gold_artist_performance, gold_genre_trends, gold_weekly_rankings, gold_rising_tracks
WITH paths AS MATERIALIZED (
    SELECT artist_id, artist_name, track_id, rank, ranking_no, trend_no, genre.total_streams
    FROM gold_artist_performance
    JOIN gold_rising_tracks USING (artist_name)
    JOIN (SELECT *, row_number() OVER () AS ranking_no FROM gold_weekly_rankings) ranking
        USING (track_id)
    JOIN (SELECT *, row_number() OVER () AS trend_no FROM gold_genre_trends) genre
        ON genre.track_genre = ranking.track_genre
), reached AS (
    SELECT artist_id, sum(total_streams)::BIGINT AS genre_streams
    FROM (SELECT DISTINCT artist_id, trend_no, total_streams FROM paths)
    GROUP BY ALL
)
SELECT artist_id, artist_name,
       count(*) AS paths,
       count(DISTINCT track_id) AS rising_tracks,
       count(DISTINCT ranking_no) AS ranking_rows,
       count(DISTINCT trend_no) AS genre_trend_rows,
       min(rank) AS best_rank,
       genre_streams
FROM paths JOIN reached USING (artist_id)
GROUP BY ALL
