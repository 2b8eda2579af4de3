-- The audience figures of each name's most recent report.
SELECT name AS artist_name,
       CASE WHEN listener_estimate IS NOT NULL
            THEN TRY_CAST(trunc(greatest(listener_estimate, 10000)) AS BIGINT)
       END AS monthly_listeners,
       followers, latest_release_year, latest_release_month
FROM (
    SELECT *, regexp_replace(artist_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name
    FROM artist_reports
)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY reported_at DESC, report_id DESC) = 1
