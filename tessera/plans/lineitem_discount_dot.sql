-- Number of priced line items and the dot product of extended price and discount.
SELECT count(*) AS pairs, sum(l_extendedprice * l_discount) AS dot
FROM lineitem
WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
HAVING count(*) > 0
