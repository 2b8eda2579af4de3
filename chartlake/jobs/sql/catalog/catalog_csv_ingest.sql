-- The typed records of the well-formed CSV lines. Headers fail the checks of the number fields.
WITH split AS (
    SELECT line_id,
           [nullif(if(regexp_full_match(field, '"([^"]|"")*"'),
                      replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',',
                                            '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1)] AS f
    FROM catalog_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,){16}')
)
SELECT line_id, f[1] AS track_id, f[2] AS track_name, f[3] AS artists, f[4] AS album_name,
       f[5]::BIGINT AS popularity, f[6] AS track_genre,
       f[7]::DOUBLE AS danceability, f[8]::DOUBLE AS energy, f[9]::DOUBLE AS valence,
       f[10]::DOUBLE AS tempo, f[11]::DOUBLE AS acousticness, f[12]::DOUBLE AS instrumentalness,
       f[13]::DOUBLE AS liveness, f[14]::DOUBLE AS speechiness,
       f[15]::BIGINT AS duration_ms, f[16]::BOOLEAN AS explicit
FROM split
WHERE f[1] IS NOT NULL
  AND (f[16] IS NULL OR lower(f[16]) IN ('true', 'false'))
  AND list_bool_and([
      v IS NULL OR (regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
      FOR v IN [f[5], f[15]]])
  AND list_bool_and([
      v IS NULL OR (regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false))
      FOR v IN f[7:14]])
