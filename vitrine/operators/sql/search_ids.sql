-- Rows where each of the terms '07919' and '1000' occurs in the transaction or customer id.
SELECT transaction_id, customer_id, amount, transaction_date, product_id
FROM purchases
WHERE (coalesce(contains(CAST(transaction_id AS VARCHAR), '07919'), false)
       OR coalesce(contains(CAST(customer_id AS VARCHAR), '07919'), false))
  AND (coalesce(contains(CAST(transaction_id AS VARCHAR), '1000'), false)
       OR coalesce(contains(CAST(customer_id AS VARCHAR), '1000'), false))
