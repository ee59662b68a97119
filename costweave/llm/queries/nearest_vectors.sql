WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(asked.weights, found.weights), lambda pair: pair[1] * pair[2])), 0) AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) AS asked
    JOIN vectors AS found ON found.vec_id <> asked.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
