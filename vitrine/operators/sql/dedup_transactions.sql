-- Latest version of each transaction: latest date, then larger amount, customer, product; nulls lowest.
SELECT transaction_id, customer_id, amount, transaction_date, product_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
  FROM purchases)
WHERE rn = 1
