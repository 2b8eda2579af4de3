-- Streams per recent week and genre.
-- uses: recent_entries
SELECT week_date, track_genre, sum(streams)::BIGINT AS total_streams
FROM recent_entries
GROUP BY ALL
