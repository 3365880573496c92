-- Per dataset: distinct lines, invalid lines, and the dot product if all lines are valid.
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) dataset, file, line_no, line FROM pair_lines
),
split AS (
  SELECT dataset, file, line_no,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM lines
),
fields AS (
  SELECT dataset, file, line_no, len(fields) AS n_fields,
         regexp_replace(fields[1], '^\s+|\s+$', '', 'g') AS xs,
         regexp_replace(fields[2], '^\s+|\s+$', '', 'g') AS ys
  FROM split
),
parsed AS (
  SELECT dataset, file, line_no,
         n_fields >= 2 AND coalesce(regexp_full_match(xs, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity'), false)
                       AND coalesce(regexp_full_match(ys, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity'), false) AS valid,
         xs, ys
  FROM fields
),
pairs AS (
  SELECT dataset, file, line_no,
         CASE WHEN valid THEN TRY_CAST(xs AS DOUBLE) END AS x,
         CASE WHEN valid THEN TRY_CAST(ys AS DOUBLE) END AS y,
         valid
  FROM parsed
)
SELECT dataset, count(*) AS n_lines, count(*) FILTER (WHERE NOT valid) AS bad_lines,
       CASE WHEN count(*) FILTER (WHERE NOT valid) = 0 THEN sum(x * y) END AS dot
FROM pairs GROUP BY dataset
