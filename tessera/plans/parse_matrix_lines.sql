-- One typed row per distinct dense-matrix line, and whether it parses.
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
)
SELECT dataset, file, line_no, i, row_values, valid FROM parsed
