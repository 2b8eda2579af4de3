-- The distinct current entries of three regions and two moods.
-- uses: gold_weekly_rankings
SELECT DISTINCT rank, track_name, primary_artist, track_genre, streams, trend, mood, energy_level
FROM gold_weekly_rankings
WHERE region IN ('Germany', 'France', 'Spain') AND mood IN ('Happy', 'Melancholic')
