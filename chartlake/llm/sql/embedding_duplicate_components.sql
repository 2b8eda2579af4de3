WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT one.vec_id AS one_id, other.vec_id AS other_id
    FROM comparable AS one JOIN comparable AS other USING (label)
    WHERE one.vec_id != other.vec_id AND CASE
        WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98
    END
), reachable (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other_id FROM reachable JOIN links ON reached = one_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one_id = vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
