-- Distinct rows with positive amount, a customer, and a date up to 2024-04-01 00:00 UTC.
SELECT DISTINCT transaction_id, customer_id, amount, transaction_date, product_id
FROM purchases
WHERE amount > 0 AND customer_id IS NOT NULL
  AND transaction_date <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
