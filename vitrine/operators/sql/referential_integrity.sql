-- References, invalid references and half-up integrity per foreign key.
WITH f AS (
  SELECT p.customer_id IS NULL OR c.customer_id IS NULL AS bad_c,
         p.product_id IS NULL OR d.product_id IS NULL AS bad_p
  FROM purchases p
  LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) c ON p.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) d ON p.product_id = d.product_id),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE bad_c) AS bc, count(*) FILTER (WHERE bad_p) AS bp FROM f),
l AS (SELECT 'customer_id' AS foreign_key, n, bc AS invalid_references FROM a UNION ALL
      SELECT 'product_id', n, bp FROM a)
SELECT foreign_key, n AS total_references, invalid_references,
       CASE WHEN n = 0 THEN 100 ELSE CAST((20000 * (n - invalid_references) + n) // (2 * n) AS DECIMAL(38,0)) / 100 END
         AS integrity_percentage
FROM l
