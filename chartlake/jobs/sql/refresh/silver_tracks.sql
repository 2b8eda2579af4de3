-- Tracks with their duration in minutes, energy level and mood.
SELECT * EXCLUDE (duration_ms),
       sign(duration_ms) * ((abs(duration_ms::HUGEINT) + 300) // 600) / 100 AS duration_min,
       CASE WHEN energy > 0.7 THEN 'High' WHEN energy > 0.4 THEN 'Medium' ELSE 'Low'
       END AS energy_level,
       CASE WHEN valence > 0.6 AND energy > 0.6 THEN 'Happy'
            WHEN valence < 0.4 AND energy > 0.6 THEN 'Intense'
            WHEN valence > 0.6 AND energy < 0.4 THEN 'Peaceful'
            ELSE 'Melancholic'
       END AS mood
FROM tracks
