-- Each genre per region and recent week.
-- uses: recent_entries
SELECT track_genre, region, week_date,
       avg(rank) AS avg_rank,
       sum(streams)::BIGINT AS total_streams,
       count(*) AS charting_tracks,
       count(*) FILTER (is_rising) AS rising_tracks
FROM recent_entries
GROUP BY ALL
