-- The tracks that each pair of markets shares, and where they charted first.
-- uses: silver_chart_history
WITH debuts AS (
    SELECT a.region AS region_a, b.region AS region_b, track_id,
           min(week_date) FILTER (chart.region = a.region) AS in_a,
           min(week_date) FILTER (chart.region = b.region) AS in_b
    FROM markets a
    JOIN markets b ON a.region < b.region
    LEFT JOIN (FROM silver_chart_history WHERE week_date IS NOT NULL) chart
        ON chart.region IN (a.region, b.region)
    GROUP BY ALL
)
SELECT region_a, region_b,
       count(in_a - in_b) AS shared_tracks,
       count(in_a - in_b) / nullif(count(track_id), 0) AS overlap,
       count(*) FILTER (in_a < in_b) AS a_first,
       count(*) FILTER (in_b < in_a) AS b_first
FROM debuts
GROUP BY ALL
