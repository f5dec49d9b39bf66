-- Date span (UTC days, inclusive) and rows after 2024-04-01 00:00 UTC.
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       CAST(date_diff('day', CAST(min(transaction_date) AT TIME ZONE 'UTC' AS DATE),
                             CAST(max(transaction_date) AT TIME ZONE 'UTC' AS DATE)) + 1 AS INTEGER) AS date_range_days,
       count(*) FILTER (WHERE transaction_date > TIMESTAMPTZ '2024-04-01 00:00:00+00') AS future_dates
FROM purchases
