-- Three validation flags per row, null tested values failing.
SELECT p.transaction_id, p.customer_id, p.amount, p.transaction_date, p.product_id,
       coalesce(p.amount > 0 AND p.amount < 10000, false) AS amount_valid,
       coalesce(CAST(p.transaction_date AT TIME ZONE 'UTC' AS DATE) <= DATE '2024-04-01', false) AS date_valid,
       k.customer_id IS NOT NULL AS customer_valid,
       coalesce(p.amount > 0 AND p.amount < 10000, false)
         AND coalesce(CAST(p.transaction_date AT TIME ZONE 'UTC' AS DATE) <= DATE '2024-04-01', false)
         AND k.customer_id IS NOT NULL AS is_valid
FROM purchases p
LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL) k
  ON p.customer_id = k.customer_id
