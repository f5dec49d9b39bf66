-- Transactions whose customer or product reference is null or unknown, one row per failing key.
SELECT 'customer_id' AS foreign_key, p.transaction_id, p.customer_id, p.amount, p.transaction_date, p.product_id
FROM purchases p LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) c ON p.customer_id = c.customer_id
WHERE c.customer_id IS NULL
UNION ALL
SELECT 'product_id', p.transaction_id, p.customer_id, p.amount, p.transaction_date, p.product_id
FROM purchases p LEFT JOIN (SELECT DISTINCT product_id FROM products) d ON p.product_id = d.product_id
WHERE d.product_id IS NULL
