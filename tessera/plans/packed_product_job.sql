-- One inner product per packed line, added left to right; datasets with a bad line are left out.
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) dataset, file, line_no, line FROM packed_lines
),
split AS (
  SELECT dataset, file, line_no,
         row_number() OVER (PARTITION BY dataset ORDER BY file, line_no) - 1 AS pos,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM lines
),
halves AS (
  SELECT dataset, pos, len(fields) // 2 AS h,
         list_transform(fields, lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS fields
  FROM split
),
checked AS (
  SELECT dataset, pos, h, fields,
         len(list_filter(fields[1:2 * h], lambda f: NOT coalesce(regexp_full_match(f, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity'), false))) = 0 AS valid
  FROM halves
),
packed AS (
  SELECT dataset, pos,
         CASE WHEN valid THEN list_transform(fields[1:h], lambda f: TRY_CAST(f AS DOUBLE)) END AS a,
         CASE WHEN valid THEN list_transform(fields[h + 1:2 * h], lambda f: TRY_CAST(f AS DOUBLE)) END AS b,
         valid
  FROM checked
)
SELECT dataset, pos,
       CASE WHEN len(a) = 0 THEN 0.0
            ELSE list_reduce(list_transform(range(1, len(a) + 1), lambda t: a[t] * b[t]), lambda acc, x: acc + x) END AS v
FROM packed
WHERE dataset NOT IN (SELECT dataset FROM packed WHERE NOT valid)
