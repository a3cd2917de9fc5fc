WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        CAST(list_inner_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors AS query
    JOIN vectors AS other ON other.vec_id != query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 20
