-- Stored cells per matrix name and reason.
SELECT c.matrix,
       CASE WHEN m.matrix IS NULL THEN 'unknown_matrix'
            WHEN c.v IS NULL THEN 'null_value'
            WHEN c.i < 0 OR c.i >= m.n_rows OR c.j < 0 OR c.j >= m.n_cols THEN 'out_of_shape'
            ELSE 'ok' END AS reason,
       count(*) AS cells
FROM matrix_cells c LEFT JOIN matrix_info m ON c.matrix = m.matrix
GROUP BY 1, 2
