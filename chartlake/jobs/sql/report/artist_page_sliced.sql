-- The chart figures of the big artists of the main genres, ranked.
-- uses: gold_artist_performance
SELECT artist_name, primary_genre, total_streams, avg_chart_rank, weeks_top10, weeks_rising,
       momentum_score,
       row_number() OVER (ORDER BY total_streams DESC NULLS LAST, artist_name) AS position
FROM gold_artist_performance
WHERE listener_tier IN ('Mega', 'Major') AND primary_genre IN ('pop', 'dance', 'hip-hop', 'rock')
