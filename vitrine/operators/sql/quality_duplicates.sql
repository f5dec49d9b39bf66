-- Rows beyond the first per transaction id, and per whole row.
SELECT (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM purchases GROUP BY transaction_id)) AS duplicate_count,
       (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM purchases
          GROUP BY transaction_id, customer_id, amount, transaction_date, product_id)) AS exact_duplicate_count
