-- The typed events of the accepted messages.
WITH objects AS MATERIALIZED (
    SELECT message_id, payload::JSON AS j FROM live_messages WHERE json_valid(payload)
), members AS (
    SELECT *,
           [CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END
            FOR member IN json_extract(j, [
                'event_id', 'track_id', 'track_name', 'artist_name',
                'region', 'event_type', 'platform', 'event_timestamp'])] AS texts
    FROM objects
)
SELECT message_id, texts[1] AS event_id, texts[2] AS track_id, texts[3] AS track_name,
       texts[4] AS artist_name, texts[5] AS region, texts[6] AS event_type, texts[7] AS platform,
       TRY_CAST(texts[8][:19] AS TIMESTAMP) AS event_timestamp,
       CASE WHEN json_type(j, 'stream_duration_sec') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(j ->> 'stream_duration_sec' AS INTEGER)
       END AS stream_duration_sec,
       CASE WHEN (j -> 'completed')::VARCHAR IN ('true', '1') THEN true
            WHEN (j -> 'completed')::VARCHAR IN ('false', '0') THEN false
       END AS completed
FROM members
WHERE event_id <> '' AND track_id <> '' AND year(event_timestamp) >= 1
  AND regexp_full_match(texts[8], '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
