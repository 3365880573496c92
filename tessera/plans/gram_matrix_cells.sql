-- Transpose of A times A for every matrix named .../a.
WITH valid AS (
  SELECT c.matrix, c.i, c.j, c.v
  FROM matrix_cells c JOIN matrix_info m ON c.matrix = m.matrix
  WHERE c.v IS NOT NULL AND c.i >= 0 AND c.i < m.n_rows AND c.j >= 0 AND c.j < m.n_cols
),
comp AS (
  SELECT matrix, i, j, sum(v) AS v, count(*) AS entries FROM valid GROUP BY matrix, i, j
)
SELECT l.matrix, l.j AS p, r.j AS q, sum(l.v * r.v) AS v
FROM comp l JOIN comp r ON l.matrix = r.matrix AND l.i = r.i
WHERE l.matrix LIKE '%/a'
GROUP BY 1, 2, 3
