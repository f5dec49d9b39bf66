-- Serving transactions newest first, ties by id as text, with 1-based positions.
WITH s AS (
  SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(customer_id AS VARCHAR) AS customer_id,
         amount, transaction_date, amount > 1000 AS is_high_value
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM purchases)
  WHERE rn = 1 AND customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY transaction_date DESC, transaction_id ASC) AS position, *
FROM s
