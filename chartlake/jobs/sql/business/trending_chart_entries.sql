-- Current entries that are rising or whose artist has a momentum above 50.
-- uses: gold_weekly_rankings, gold_artist_performance
SELECT region, rank, track_id, track_name, primary_artist, is_rising, momentum_score
FROM gold_weekly_rankings
LEFT JOIN (
    SELECT artist_name, max(momentum_score) AS momentum_score
    FROM gold_artist_performance
    GROUP BY ALL
) ON artist_name = primary_artist
WHERE is_rising OR momentum_score > 50
