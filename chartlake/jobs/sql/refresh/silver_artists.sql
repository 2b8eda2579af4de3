-- Artists with their latest release, its age on the default run date, and their tier.
SELECT * EXCLUDE (latest_release_year, latest_release_month),
       CASE WHEN latest_release_year BETWEEN 1000 AND 9999 AND latest_release_month BETWEEN 1 AND 12
            THEN make_date(latest_release_year, latest_release_month, 1)
       END AS latest_release_date,
       round((DATE '2025-07-07' - latest_release_date) / 30, 1) AS months_since_release,
       CASE WHEN monthly_listeners > 10000000 THEN 'Mega'
            WHEN monthly_listeners > 1000000 THEN 'Major'
            WHEN monthly_listeners > 100000 THEN 'Mid'
            ELSE 'Indie'
       END AS listener_tier
FROM artists
