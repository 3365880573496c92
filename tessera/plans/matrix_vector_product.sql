-- Product of g/b and the vector g/x for groups whose sizes agree.
WITH valid AS (
  SELECT c.matrix, c.i, c.j, c.v
  FROM matrix_cells c JOIN matrix_info m ON c.matrix = m.matrix
  WHERE c.v IS NOT NULL AND c.i >= 0 AND c.i < m.n_rows AND c.j >= 0 AND c.j < m.n_cols
),
comp AS (
  SELECT matrix, i, j, sum(v) AS v, count(*) AS entries FROM valid GROUP BY matrix, i, j
),
groups AS (
  SELECT substr(b.matrix, 1, length(b.matrix) - 2) AS group_name
  FROM matrix_info b JOIN matrix_info x
    ON x.matrix = substr(b.matrix, 1, length(b.matrix) - 2) || '/x'
  WHERE b.matrix LIKE '%/b' AND x.n_cols = 1 AND b.n_cols = x.n_rows
),
b AS (SELECT g.group_name, c.i, c.j, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/b'),
x AS (SELECT g.group_name, c.i, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/x' WHERE c.j = 0)
SELECT b.group_name, b.i, sum(b.v * x.v) AS v
FROM b JOIN x ON b.group_name = x.group_name AND b.j = x.i
GROUP BY 1, 2
