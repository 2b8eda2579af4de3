-- The artist measures by tier and genre, by each alone, and overall.
-- uses: gold_artist_performance
SELECT ['tier_genre', 'tier', 'genre', 'total'][grouping(listener_tier, primary_genre) + 1]
           AS level,
       listener_tier, primary_genre,
       count(*) AS artists,
       sum(total_streams)::BIGINT AS total_streams,
       avg(momentum_score) AS avg_momentum_score,
       count(*) FILTER (months_since_release >= 12) AS inactive_artists
FROM gold_artist_performance
GROUP BY CUBE (listener_tier, primary_genre)
