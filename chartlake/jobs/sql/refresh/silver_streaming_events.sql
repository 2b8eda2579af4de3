-- Play counts with a typed UTC time, its date and its hour.
SELECT event_id, track_id, region, moment AS "timestamp", stream_count, source,
       moment::DATE AS event_date, hour(moment)::INTEGER AS hour_of_day
FROM (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
                 AND "timestamp" >= '0001'
                THEN TRY_CAST("timestamp" AS TIMESTAMP)
           END AS moment
    FROM batch_events
)
