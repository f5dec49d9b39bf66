-- Issue counts by category with severity, the row count and the UTC period covered.
WITH s AS (SELECT avg(CAST(amount AS DOUBLE)) AS mu, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM purchases),
t AS (
  SELECT count(*) AS total_records,
         coalesce(sum(CAST(transaction_id IS NULL AS INTEGER) + CAST(customer_id IS NULL AS INTEGER)
             + CAST(amount IS NULL AS INTEGER) + CAST(transaction_date IS NULL AS INTEGER)
             + CAST(product_id IS NULL AS INTEGER)), 0) AS missing,
         count(*) FILTER (WHERE abs(CAST(amount AS DOUBLE) - (SELECT mu FROM s)) > 3 * (SELECT sd FROM s)) AS anomalies,
         count(*) FILTER (WHERE transaction_date < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS format_errors,
         CAST(min(transaction_date) AT TIME ZONE 'UTC' AS DATE) AS period_start,
         CAST(max(transaction_date) AT TIME ZONE 'UTC' AS DATE) AS period_end
  FROM purchases),
d AS (SELECT coalesce(sum(c - 1), 0) AS duplicates FROM (SELECT count(*) AS c FROM purchases GROUP BY transaction_id))
SELECT 'missing_values' AS category, missing AS issue_count, 'medium' AS severity, total_records, period_start, period_end FROM t
UNION ALL SELECT 'anomalies', anomalies, 'high', total_records, period_start, period_end FROM t
UNION ALL SELECT 'format_errors', format_errors, 'low', total_records, period_start, period_end FROM t
UNION ALL SELECT 'duplicates', (SELECT duplicates FROM d), 'high', total_records, period_start, period_end FROM t
