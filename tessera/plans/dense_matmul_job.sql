-- Product of the dense operands A and B of every valid group.
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) dataset, file, line_no, indexed, line FROM matrix_lines
),
split AS (
  SELECT dataset, file, line_no, indexed,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM lines
),
parts AS (
  SELECT dataset, file, line_no, indexed,
         CASE WHEN indexed THEN regexp_replace(fields[1], '^\s+|\s+$', '', 'g') END AS idx_text,
         list_transform(CASE WHEN indexed THEN fields[2:] ELSE fields END,
                        lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS vals
  FROM split
),
checked AS (
  SELECT *,
         (NOT indexed OR (coalesce(regexp_full_match(idx_text, '[0-9]+'), false)
                          AND TRY_CAST(idx_text AS BIGINT) IS NOT NULL)) AS index_ok,
         len(list_filter(vals, lambda f: NOT coalesce(regexp_full_match(f, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false))) = 0 AS values_ok
  FROM parts
),
parsed AS (
  SELECT dataset, file, line_no,
         CASE WHEN NOT indexed THEN line_no WHEN index_ok THEN TRY_CAST(idx_text AS BIGINT) END AS i,
         CASE WHEN index_ok AND values_ok THEN list_transform(vals, lambda f: TRY_CAST(f AS DOUBLE)) END AS row_values,
         index_ok AND values_ok AS valid
  FROM checked
),
ops AS (
  SELECT dataset,
         regexp_extract(dataset, '^(.*)/([^/]*)$', 1) AS group_name,
         regexp_extract(dataset, '^(.*)/([^/]*)$', 2) AS operand,
         count(*) AS r, count(*) FILTER (WHERE NOT valid) AS bad,
         min(len(row_values)) AS wmin, max(len(row_values)) AS wmax,
         count(DISTINCT i) AS di, min(i) AS imin, max(i) AS imax
  FROM parsed GROUP BY dataset
),
valid_ops AS (
  SELECT * FROM ops WHERE bad = 0 AND wmin = wmax AND wmin >= 1 AND di = r AND imin = 0 AND imax = r - 1
),
groups AS (
  SELECT a.group_name, a.r AS m, a.wmin AS k, b.wmin AS n
  FROM valid_ops a JOIN valid_ops b ON a.group_name = b.group_name
  WHERE a.operand = 'a' AND b.operand = 'b' AND a.wmin = b.r
),
cells AS (
  SELECT o.group_name, o.operand, p.i, generate_subscripts(p.row_values, 1) - 1 AS j, unnest(p.row_values) AS v
  FROM parsed p JOIN valid_ops o ON p.dataset = o.dataset
),
product AS (
  SELECT a.group_name, a.i, b.j, sum(a.v * b.v) AS v
  FROM cells a JOIN cells b ON a.group_name = b.group_name AND a.j = b.i
  WHERE a.operand = 'a' AND b.operand = 'b' AND a.group_name IN (SELECT group_name FROM groups)
  GROUP BY 1, 2, 3
)
SELECT group_name, i, j, v FROM product
