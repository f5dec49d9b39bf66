-- February 2024 transactions of at least 100; the end day counts only at midnight.
SELECT transaction_id, customer_id, amount, transaction_date, product_id
FROM purchases
WHERE transaction_date >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND transaction_date <= TIMESTAMPTZ '2024-02-29 00:00:00+00'
  AND amount >= 100
