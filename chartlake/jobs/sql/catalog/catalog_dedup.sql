-- The most popular export row of each track.
SELECT *
FROM raw_tracks
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY popularity DESC NULLS LAST, row_no) = 1
