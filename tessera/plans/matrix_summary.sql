-- Per declared matrix: stored rows, cells, density, total, norms and trace.
WITH valid AS (
  SELECT c.matrix, c.i, c.j, c.v
  FROM matrix_cells c JOIN matrix_info m ON c.matrix = m.matrix
  WHERE c.v IS NOT NULL AND c.i >= 0 AND c.i < m.n_rows AND c.j >= 0 AND c.j < m.n_cols
),
comp AS (
  SELECT matrix, i, j, sum(v) AS v, count(*) AS entries FROM valid GROUP BY matrix, i, j
),
stats AS (
  SELECT matrix, sum(entries) AS stored, count(*) AS cells, sum(v) AS total,
         sqrt(sum(v * v)) AS frobenius, max(abs(v)) AS max_abs,
         sum(CASE WHEN i = j THEN v ELSE 0.0 END) AS diagonal
  FROM comp GROUP BY matrix
)
SELECT m.matrix,
       coalesce(s.stored, 0)::BIGINT AS stored,
       coalesce(s.cells, 0)::BIGINT AS cells,
       coalesce(s.cells, 0)::DOUBLE / (m.n_rows * m.n_cols) AS density,
       coalesce(s.total, 0.0) AS total,
       coalesce(s.frobenius, 0.0) AS frobenius,
       s.max_abs,
       CASE WHEN m.n_rows = m.n_cols THEN coalesce(s.diagonal, 0.0) END AS trace
FROM matrix_info m LEFT JOIN stats s ON m.matrix = s.matrix
