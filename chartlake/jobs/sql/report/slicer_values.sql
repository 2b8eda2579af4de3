-- The distinct values of each slicer, in order.
-- uses: gold_weekly_rankings, gold_artist_performance
SELECT *, row_number() OVER (PARTITION BY slicer ORDER BY value NULLS FIRST) AS position
FROM (
    SELECT 'region' AS slicer, region AS value FROM gold_weekly_rankings
    UNION SELECT 'track_genre', track_genre FROM gold_weekly_rankings
    UNION SELECT 'mood', mood FROM gold_weekly_rankings
    UNION SELECT 'listener_tier', listener_tier FROM gold_artist_performance
    UNION SELECT 'primary_genre', primary_genre FROM gold_artist_performance
)
