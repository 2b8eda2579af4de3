-- The rows per source and region, and whether that region is covered.
SELECT source_table, region,
       coalesce(region IN (SELECT region FROM markets), false) AS allowed,
       count(*) AS row_count
FROM (
    SELECT 'chart_history' AS source_table, region FROM chart_history
    UNION ALL SELECT 'batch_events', region FROM batch_events
    UNION ALL SELECT 'live_events', region FROM live_events
)
GROUP BY source_table, region
