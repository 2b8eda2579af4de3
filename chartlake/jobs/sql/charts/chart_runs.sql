-- Each unbroken series of Mondays that a track spent on a chart.
-- uses: best_weekly_entries
SELECT region, track_id,
       row_number() OVER (PARTITION BY region, track_id ORDER BY island) AS run_no,
       min(week_date) AS first_week,
       max(week_date) AS last_week,
       count(*) AS weeks,
       min(rank) AS peak_rank,
       first(week_date ORDER BY rank, week_date) AS peak_week,
       coalesce(sum(streams), 0)::BIGINT AS total_streams
FROM (
    SELECT *, week_date - 7 * (row_number() OVER in_order)::INTEGER AS island
    FROM best_weekly_entries
    WHERE isodow(week_date) = 1
    WINDOW in_order AS (PARTITION BY region, track_id ORDER BY week_date)
)
GROUP BY region, track_id, island
