-- Each transaction with its customer's details; repeated customer rows count once.
SELECT p.transaction_id, p.customer_id, p.amount, p.transaction_date, p.product_id,
       s.name, s.email, s.registration_date
FROM purchases p
LEFT JOIN (SELECT DISTINCT customer_id, name, email, registration_date FROM shoppers) s
  ON p.customer_id = s.customer_id
