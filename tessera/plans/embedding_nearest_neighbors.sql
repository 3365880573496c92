-- The ten other embeddings with the largest inner product, ties to the smaller id.
WITH e AS (
  SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda v: v IS NULL)) = 0
),
scored AS (
  SELECT a.vec_id, b.vec_id AS neighbor, list_dot_product(a.x, b.x) AS score
  FROM e a JOIN e b ON len(a.x) = len(b.x) AND a.vec_id <> b.vec_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor) AS rank FROM scored
)
SELECT vec_id, rank::INTEGER AS rank, neighbor, score FROM ranked WHERE rank <= 10
