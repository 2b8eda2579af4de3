-- The tracks and audio features with more than one value in the export.
SELECT track_id, feature,
       count(*) AS track_rows,
       count(DISTINCT value) AS distinct_values,
       min(value) AS min_value,
       max(value) AS max_value
FROM raw_tracks UNPIVOT INCLUDE NULLS (value FOR feature IN (
    danceability, energy, valence, tempo, acousticness, instrumentalness, liveness, speechiness))
GROUP BY ALL
HAVING distinct_values > 1
