-- Supplier-by-part quantities times part-by-line-number quantities.
WITH items AS (
  SELECT * FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_quantity IS NOT NULL
),
a AS (SELECT l_suppkey AS i, l_partkey AS j, sum(l_quantity) AS v FROM items GROUP BY 1, 2),
b AS (SELECT l_partkey AS i, l_linenumber::BIGINT AS j, sum(l_quantity) AS v FROM items GROUP BY 1, 2)
SELECT a.i, b.j, sum(a.v * b.v) AS v
FROM a JOIN b ON a.j = b.i
GROUP BY 1, 2
