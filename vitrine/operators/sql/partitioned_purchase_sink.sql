-- Rows per UTC day of the transaction date (null dates form their own group).
SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS txn_day, count(*) AS row_count
FROM purchases GROUP BY 1
