-- Each artist's totals over the chart history with all updates applied.
-- uses: chart_history_upsert
SELECT *,
       (2000 * weeks_rising + chart_appearances) // (2 * chart_appearances) / 10 AS momentum_score
FROM (
    SELECT artist_id, artist_name,
           sum(streams)::BIGINT AS total_streams,
           avg(rank) AS avg_chart_rank,
           count(*) AS chart_appearances,
           count(*) FILTER (trend IN ('MOVE_UP', 'NEW_ENTRY')) AS weeks_rising,
           count(*) FILTER (rank <= 10) AS weeks_top10
    FROM chart_history_upsert JOIN tracks USING (track_id) JOIN artists USING (artist_id)
    GROUP BY ALL
)
