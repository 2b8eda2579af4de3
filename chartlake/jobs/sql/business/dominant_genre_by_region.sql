-- Each region's leading genre of the recent weeks by streams and by mean rank.
-- uses: recent_entries
SELECT region,
       first(track_genre ORDER BY total DESC, track_genre) AS genre_by_streams,
       max(total) AS top_streams,
       first(track_genre ORDER BY mean_rank, track_genre) AS genre_by_rank,
       min(mean_rank) AS best_avg_rank,
       min(earliest) AS first_week,
       max(latest) AS last_week
FROM (
    SELECT region, track_genre, coalesce(sum(streams), 0)::BIGINT AS total, avg(rank) AS mean_rank,
           min(week_date) AS earliest, max(week_date) AS latest
    FROM recent_entries
    WHERE track_genre IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
