-- Current top-ten entries per energy level, ranked.
-- uses: gold_weekly_rankings
SELECT energy_level, count(*) AS top_10_tracks,
       row_number() OVER (ORDER BY count(*) DESC, energy_level) AS position
FROM gold_weekly_rankings
WHERE rank <= 10
GROUP BY energy_level
