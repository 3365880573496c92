-- Click rate per text key from referrer, ad and flag lines; only a flag of exactly 1 is a click.
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, line FROM label_lines
),
split AS (
  SELECT CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM lines
)
SELECT fields[1] AS referrer, fields[2] AS ad_id, count(*) AS lines,
       count(*) FILTER (WHERE fields[3] = '1') AS clicks,
       (count(*) FILTER (WHERE fields[3] = '1'))::DOUBLE / count(*) AS rate
FROM split WHERE len(fields) >= 2
GROUP BY 1, 2
