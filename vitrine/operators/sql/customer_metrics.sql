-- Per customer over deduplicated transactions; the mean is rounded half up in whole cents.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1),
g AS (
  SELECT customer_id, sum(amount) AS total_spent, count(*) AS transaction_count,
         sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n
  FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(total_spent AS DECIMAL(20,2)) AS total_spent, transaction_count,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END
         AS avg_transaction_value
FROM g
