-- Per group valid on both sides: the packed-line product compared with the operand-file product.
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
),
plines AS (
  SELECT DISTINCT ON (file, line_no) dataset, file, line_no, line FROM packed_lines
),
psplit AS (
  SELECT dataset, file, line_no,
         row_number() OVER (PARTITION BY dataset ORDER BY file, line_no) - 1 AS pos,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM plines
),
phalves AS (
  SELECT dataset, pos, len(fields) // 2 AS h,
         list_transform(fields, lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS fields
  FROM psplit
),
pchecked AS (
  SELECT dataset, pos, h, fields,
         len(list_filter(fields[1:2 * h], lambda f: NOT coalesce(regexp_full_match(f, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity'), false))) = 0 AS valid
  FROM phalves
),
packed AS (
  SELECT dataset, pos,
         CASE WHEN valid THEN list_transform(fields[1:h], lambda f: TRY_CAST(f AS DOUBLE)) END AS a,
         CASE WHEN valid THEN list_transform(fields[h + 1:2 * h], lambda f: TRY_CAST(f AS DOUBLE)) END AS b,
         valid
  FROM pchecked
),
packed_ok AS (
  SELECT dataset AS group_name FROM packed GROUP BY dataset HAVING count(*) FILTER (WHERE NOT valid) = 0
),
both_ok AS (
  SELECT g.group_name, g.n FROM groups g JOIN packed_ok p ON g.group_name = p.group_name
),
actual AS (
  SELECT p.dataset AS group_name, p.pos // b.n AS i, p.pos % b.n AS j,
         CASE WHEN len(p.a) = 0 THEN 0.0
              ELSE list_reduce(list_transform(range(1, len(p.a) + 1), lambda t: p.a[t] * p.b[t]), lambda acc, x: acc + x) END AS v
  FROM packed p JOIN both_ok b ON p.dataset = b.group_name
),
expected AS (
  SELECT p.* FROM product p JOIN both_ok b ON p.group_name = b.group_name
),
joined AS (
  SELECT coalesce(a.group_name, e.group_name) AS group_name, a.v AS av, e.v AS ev,
         a.group_name IS NOT NULL AS in_a, e.group_name IS NOT NULL AS in_e
  FROM actual a FULL OUTER JOIN expected e ON a.group_name = e.group_name AND a.i = e.i AND a.j = e.j
),
flagged AS (
  SELECT *, in_a AND in_e AND (CASE WHEN isnan(av) AND isnan(ev) THEN false
                                    WHEN isnan(av) OR isnan(ev) THEN true
                                    WHEN av = ev THEN false
                                    ELSE abs(av - ev) > 1e-9 + 1e-9 * abs(ev) END) AS differing
  FROM joined
)
SELECT group_name,
       count(*) FILTER (WHERE in_a AND in_e) AS compared,
       count(*) FILTER (WHERE in_e AND NOT in_a) AS missing,
       count(*) FILTER (WHERE in_a AND NOT in_e) AS extra,
       count(*) FILTER (WHERE differing) AS differing,
       max(abs(av - ev)) FILTER (WHERE differing AND NOT isnan(abs(av - ev))) AS max_error
FROM flagged GROUP BY group_name
