-- a * (b * x) per group, the vector multiplied first.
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
  FROM matrix_info a
  JOIN matrix_info b ON b.matrix = substr(a.matrix, 1, length(a.matrix) - 2) || '/b'
  JOIN matrix_info x ON x.matrix = substr(a.matrix, 1, length(a.matrix) - 2) || '/x'
  WHERE a.matrix LIKE '%/a' AND a.n_cols = b.n_rows AND b.n_cols = x.n_rows AND x.n_cols = 1
),
a AS (SELECT g.group_name, c.i, c.j, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/a'),
b AS (SELECT g.group_name, c.i, c.j, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/b'),
x AS (SELECT g.group_name, c.i, c.v FROM comp c JOIN groups g ON c.matrix = g.group_name || '/x' WHERE c.j = 0),
y AS (SELECT b.group_name, b.i, sum(b.v * x.v) AS v FROM b JOIN x ON b.group_name = x.group_name AND b.j = x.i GROUP BY 1, 2)
SELECT a.group_name, a.i, sum(a.v * y.v) AS v
FROM a JOIN y ON a.group_name = y.group_name AND a.j = y.i
GROUP BY 1, 2
