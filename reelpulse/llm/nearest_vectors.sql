WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT asked.vec_id AS query_id, whole.vec_id, list_inner_product(asked.vector, whole.vector)::BIGINT AS score
      FROM whole AS asked JOIN whole ON asked.vec_id % 50 = 0 AND asked.vec_id != whole.vec_id)
QUALIFY rank <= 5
