-- The artists at or above the 75th percentile of chart streams.
-- uses: gold_artist_performance
SELECT artist_id, artist_name, total_streams,
       quantile_cont(total_streams, 0.75) OVER () AS threshold
FROM gold_artist_performance
QUALIFY total_streams >= threshold
