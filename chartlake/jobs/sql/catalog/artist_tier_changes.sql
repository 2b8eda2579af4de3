-- The days on which a name's last listener estimate falls in another tier than the one before.
WITH estimates AS (
    SELECT regexp_replace(artist_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
           timezone('UTC', reported_at)::DATE AS report_date,
           TRY_CAST(trunc(greatest(last(listener_estimate ORDER BY reported_at, report_id), 10000))
                    AS BIGINT) AS monthly_listeners
    FROM artist_reports
    WHERE listener_estimate IS NOT NULL
    GROUP BY ALL
), tiers AS (
    SELECT name AS artist_name, report_date, monthly_listeners,
           CASE WHEN monthly_listeners > 10000000 THEN 'Mega'
                WHEN monthly_listeners > 1000000 THEN 'Major'
                WHEN monthly_listeners > 100000 THEN 'Mid'
                ELSE 'Indie'
           END AS listener_tier
    FROM estimates
    WHERE name <> ''
)
SELECT *, lag(listener_tier) OVER (PARTITION BY artist_name ORDER BY report_date) AS previous_tier
FROM tiers
QUALIFY listener_tier <> previous_tier
