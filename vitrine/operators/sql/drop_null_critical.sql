-- Transactions with id, customer, amount and date present.
SELECT transaction_id, customer_id, amount, transaction_date, product_id
FROM purchases
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND amount IS NOT NULL AND transaction_date IS NOT NULL
