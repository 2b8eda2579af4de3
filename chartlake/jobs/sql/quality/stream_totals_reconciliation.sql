-- Each region's chart rows and streams by what becomes of them on the way to an artist.
SELECT *, total_streams / nullif(sum(total_streams) OVER (PARTITION BY region), 0) AS stream_share
FROM (
    SELECT region,
           CASE WHEN tracks.track_id IS NULL THEN 'unknown_track'
                WHEN tracks.artist_id IS NULL THEN 'no_artist'
                WHEN artists.artist_id IS NULL THEN 'unknown_artist'
                ELSE 'counted'
           END AS outcome,
           count(*) AS chart_rows,
           coalesce(sum(streams), 0)::BIGINT AS total_streams
    FROM chart_history
    LEFT JOIN tracks ON tracks.track_id = chart_history.track_id
    LEFT JOIN artists ON artists.artist_id = tracks.artist_id
    GROUP BY ALL
)
