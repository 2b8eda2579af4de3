WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)
            AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text)
            AS learnt
    FROM turns
    GROUP BY conv_id
)
SELECT
    conv_id,
    n_turns,
    sha256(said) AS turns_sha256,
    length(learnt) AS loss_chars,
    sha256(learnt) AS loss_sha256,
    length(regexp_replace(replace(said, '\', '\\'), '<(turn>|text>|/turn>)', '\\60;\1', 'g'))
        + n_turns * (length('<turn><text></turn>') - 1) AS formatted_chars
FROM joined
