-- Rising entries of the recent weeks per genre, ranked.
-- uses: recent_entries
SELECT *, row_number() OVER (ORDER BY rising_tracks DESC, track_genre NULLS LAST) AS position
FROM (
    SELECT track_genre, count(*) FILTER (is_rising) AS rising_tracks
    FROM recent_entries
    GROUP BY ALL
)
