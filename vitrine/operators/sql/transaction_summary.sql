-- Total, count and half-even mean of the transactions from 2024-01-01 to 2024-03-31 midnight.
WITH m AS (
  SELECT coalesce(sum(amount), 0) AS total, count(*) AS cnt,
         coalesce(sum(CAST(amount * 100 AS HUGEINT)), 0) AS cents, count(amount) AS n
  FROM purchases
  WHERE transaction_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND transaction_date <= TIMESTAMPTZ '2024-03-31 00:00:00+00'),
q AS (SELECT *, abs(cents) // greatest(n, 1) AS qq, abs(cents) % greatest(n, 1) AS rr FROM m)
SELECT CAST(total AS DECIMAL(20,2)) AS total_amount, cnt AS transaction_count,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(14,2))
            ELSE CAST(sign(cents) * (qq + CASE WHEN 2 * rr > n OR (2 * rr = n AND qq % 2 = 1) THEN 1 ELSE 0 END)
                      AS DECIMAL(38,0)) / 100 END AS avg_amount
FROM q
