-- Every row of the smallest transaction id.
SELECT transaction_id, customer_id, amount, transaction_date, product_id
FROM purchases
WHERE transaction_id = (SELECT min(transaction_id) FROM purchases)
