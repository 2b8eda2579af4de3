-- The distinct edges of the three relations.
-- uses: gold_artist_performance, gold_genre_trends, gold_weekly_rankings, gold_rising_tracks
SELECT 'gold_artist_performance_has_gold_rising_tracks' AS relation,
       artist_id AS source_key, track_id AS target_key
FROM gold_artist_performance JOIN gold_rising_tracks USING (artist_name)
UNION
SELECT 'gold_weekly_rankings_has_gold_rising_tracks',
       concat_ws('|', region, rank, track_id), track_id
FROM gold_weekly_rankings JOIN gold_rising_tracks USING (track_id)
UNION
SELECT 'gold_weekly_rankings_has_gold_genre_trends',
       concat_ws('|', ranking.region, rank, track_id),
       concat_ws('|', track_genre, genre.region, week_date)
FROM gold_weekly_rankings ranking JOIN gold_genre_trends genre USING (track_genre)
