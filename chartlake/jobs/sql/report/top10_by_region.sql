-- Current top-ten entries per region.
-- uses: gold_weekly_rankings
SELECT region, count(*) AS top_10_tracks
FROM gold_weekly_rankings
WHERE rank <= 10
GROUP BY ALL
