-- The rows in which the genre trends differ before and after the chart updates.
-- uses: gold_genre_trends, chart_history_upsert
WITH dated AS (
    SELECT * REPLACE (TRY_CAST(week_date AS DATE) AS week_date)
    FROM chart_history_upsert
    WHERE regexp_full_match(week_date, '\d{4}-\d\d-\d\d') AND week_date >= '0001'
), updated AS (
    SELECT track_genre, region, week_date,
           avg(rank) AS avg_rank,
           sum(streams)::BIGINT AS total_streams,
           count(*) AS charting_tracks,
           count(*) FILTER (trend IN ('MOVE_UP', 'NEW_ENTRY')) AS rising_tracks
    FROM dated JOIN tracks USING (track_id)
    WHERE week_date IN (SELECT DISTINCT week_date FROM dated ORDER BY 1 DESC NULLS LAST LIMIT 4)
    GROUP BY ALL
), differing AS (
    SELECT *, 'inserted' AS side FROM (FROM updated EXCEPT FROM gold_genre_trends)
    UNION ALL
    SELECT *, 'deleted' FROM (FROM gold_genre_trends EXCEPT FROM updated)
)
SELECT track_genre, region, week_date,
       if(count(*) OVER same_key = 2, 'updated', side) AS change,
       avg_rank, total_streams, charting_tracks, rising_tracks
FROM differing
WINDOW same_key AS (PARTITION BY track_genre, region, week_date)
QUALIFY side = max(side) OVER same_key
