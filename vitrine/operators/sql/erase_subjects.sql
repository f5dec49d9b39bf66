-- Transactions of customers who did not ask for erasure (by id or by matching e-mail).
WITH req AS (SELECT * FROM privacy_requests WHERE lower(trim(request_type)) = 'erasure'),
erased AS (
  SELECT customer_id FROM req WHERE customer_id IS NOT NULL
  UNION
  SELECT s.customer_id FROM shoppers s JOIN req r ON lower(trim(s.email)) = lower(trim(r.email)))
SELECT transaction_id, customer_id, amount, transaction_date, product_id
FROM purchases p
WHERE p.customer_id IS NULL OR p.customer_id NOT IN (SELECT customer_id FROM erased WHERE customer_id IS NOT NULL)
