-- Product of g/a and g/b for groups whose inner sizes agree.
WITH valid AS (
  SELECT c.matrix, c.i, c.j, c.v
  FROM matrix_cells c JOIN matrix_info m ON c.matrix = m.matrix
  WHERE c.v IS NOT NULL AND c.i >= 0 AND c.i < m.n_rows AND c.j >= 0 AND c.j < m.n_cols
),
comp AS (
  SELECT matrix, i, j, sum(v) AS v, count(*) AS entries FROM valid GROUP BY matrix, i, j
),
groups AS (
  SELECT substr(a.matrix, 1, length(a.matrix) - 2) AS group_name
  FROM matrix_info a JOIN matrix_info b
    ON b.matrix = substr(a.matrix, 1, length(a.matrix) - 2) || '/b'
  WHERE a.matrix LIKE '%/a' AND a.n_cols = b.n_rows
),
a AS (SELECT g.group_name, c.i, c.j, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/a'),
b AS (SELECT g.group_name, c.i, c.j, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/b')
SELECT a.group_name, a.i, b.j, sum(a.v * b.v) AS v
FROM a JOIN b ON a.group_name = b.group_name AND a.j = b.i
GROUP BY 1, 2, 3
