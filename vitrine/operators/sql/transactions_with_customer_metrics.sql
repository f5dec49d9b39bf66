-- Deduplicated transactions with UTC date parts, the flag over 1000 and the customer's totals.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1),
g AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent, count(*) AS transaction_count,
         sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n
  FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(d.transaction_id AS VARCHAR) AS transaction_id, CAST(d.customer_id AS VARCHAR) AS customer_id,
       d.amount, d.transaction_date,
       CAST(year(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       coalesce(d.amount > 1000, false) AS is_high_value,
       g.total_spent, g.transaction_count,
       CASE WHEN g.n > 0 THEN CAST(sign(g.cents) * ((2 * abs(g.cents) + g.n) // (2 * g.n)) AS DECIMAL(38,0)) / 100 END
         AS avg_transaction_value
FROM d LEFT JOIN g ON d.customer_id = g.customer_id
