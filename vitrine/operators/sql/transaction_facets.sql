-- High-value (over 1000) transactions of the 7 days before 2024-03-31, that day included.
SELECT transaction_id, customer_id, amount, transaction_date, coalesce(amount > 1000, false) AS is_high_value
FROM purchases
WHERE transaction_date >= TIMESTAMPTZ '2024-03-24 00:00:00+00'
  AND transaction_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND coalesce(amount > 1000, false)
