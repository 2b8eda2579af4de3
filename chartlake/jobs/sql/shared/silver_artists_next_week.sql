-- The silver artists with releases aged to a week after the default run date.
-- uses: silver_artists as artists_this_week
SELECT * REPLACE (round((DATE '2025-07-14' - latest_release_date) / 30, 1) AS months_since_release)
FROM artists_this_week
