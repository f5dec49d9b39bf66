-- Null count and half-up percentage per transaction column.
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE transaction_id IS NULL) AS m1,
         count(*) FILTER (WHERE customer_id IS NULL) AS m2,
         count(*) FILTER (WHERE amount IS NULL) AS m3,
         count(*) FILTER (WHERE transaction_date IS NULL) AS m4,
         count(*) FILTER (WHERE product_id IS NULL) AS m5
  FROM purchases),
l AS (
  SELECT 'transaction_id' AS column_name, m1 AS missing_count, n FROM c UNION ALL
  SELECT 'customer_id', m2, n FROM c UNION ALL
  SELECT 'amount', m3, n FROM c UNION ALL
  SELECT 'transaction_date', m4, n FROM c UNION ALL
  SELECT 'product_id', m5, n FROM c)
SELECT column_name, missing_count,
       CASE WHEN n = 0 THEN 0 ELSE CAST((20000 * missing_count + n) // (2 * n) AS DECIMAL(38,0)) / 100 END
         AS missing_percentage
FROM l
