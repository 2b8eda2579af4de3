-- Each region's genre with the most live streams.
SELECT region, track_genre, count(*) AS stream_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM live_events JOIN tracks USING (track_id)
WHERE event_type = 'stream' AND track_genre IS NOT NULL
GROUP BY region, track_genre
QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, track_genre) = 1
