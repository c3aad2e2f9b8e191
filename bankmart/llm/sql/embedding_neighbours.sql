WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        list_inner_product(asked.vector, offered.vector) AS score
    FROM usable AS asked JOIN usable AS offered
        ON len(asked.vector) = len(offered.vector) AND asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
