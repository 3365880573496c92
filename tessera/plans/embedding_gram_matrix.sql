-- Transpose of E times E over embedding dimensions; NULL embeddings and elements are absent.
WITH c AS (
  SELECT vec_id AS r, generate_subscripts(embedding, 1) - 1 AS j, unnest(embedding)::DOUBLE AS v
  FROM embeddings WHERE embedding IS NOT NULL
)
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM c a JOIN c b ON a.r = b.r
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY 1, 2
