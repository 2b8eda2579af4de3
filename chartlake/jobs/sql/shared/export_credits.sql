-- Every piece of every export row's credit list, stripped of Unicode white space.
SELECT row_no, track_id, credit_no,
       regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS artist_name
FROM (
    SELECT row_no, track_id,
           unnest(string_split(artists, ';')) AS piece,
           generate_subscripts(string_split(artists, ';'), 1) AS credit_no
    FROM raw_tracks
)
