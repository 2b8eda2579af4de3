-- Each charting artist's totals and momentum.
-- uses: artist_chart_rows
SELECT *,
       (2000 * weeks_rising + chart_appearances) // (2 * chart_appearances) / 10 AS momentum_score
FROM (
    SELECT artist_id, artist_name, primary_genre, listener_tier, months_since_release,
           sum(streams)::BIGINT AS total_streams,
           avg(rank) AS avg_chart_rank,
           count(*) AS chart_appearances,
           count(*) FILTER (is_rising) AS weeks_rising,
           count(*) FILTER (is_top10) AS weeks_top10
    FROM artist_chart_rows
    GROUP BY ALL
)
