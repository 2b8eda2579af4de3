-- The danceable entries and streams of each regional weekly chart.
-- uses: silver_chart_history
SELECT region, week_date,
       count(*) AS entries,
       count(*) FILTER (danceability >= 0.7) AS danceable_entries,
       coalesce(sum(streams), 0)::BIGINT AS total_streams,
       coalesce(sum(streams) FILTER (danceability >= 0.7), 0)::BIGINT AS danceable_streams,
       danceable_streams / nullif(total_streams, 0) AS danceable_share
FROM silver_chart_history JOIN tracks USING (track_id)
WHERE week_date IS NOT NULL
GROUP BY region, week_date
