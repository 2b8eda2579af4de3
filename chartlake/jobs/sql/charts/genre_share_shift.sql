-- Each genre's share and rank per region and week, beside those of seven days earlier.
-- uses: silver_chart_history
WITH shares AS (
    SELECT *,
           total_streams / nullif(sum(total_streams) OVER (PARTITION BY region, week_date), 0)
               AS share,
           rank() OVER (PARTITION BY region, week_date ORDER BY total_streams DESC) AS genre_rank
    FROM (
        SELECT region, week_date, track_genre, coalesce(sum(streams), 0)::BIGINT AS total_streams
        FROM silver_chart_history JOIN tracks USING (track_id)
        WHERE week_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT later.*, earlier.share AS previous_share, earlier.genre_rank AS previous_genre_rank
FROM shares later
LEFT JOIN shares earlier
    ON earlier.region = later.region
   AND earlier.track_genre IS NOT DISTINCT FROM later.track_genre
   AND earlier.week_date = later.week_date - 7
