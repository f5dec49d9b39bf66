-- The dated report items: overview, issue counts, integrity, quality scores and date checks, as doubles.
SELECT 'overview' AS section, 'total_records' AS item, CAST(count(*) AS DOUBLE) AS value FROM purchases
UNION ALL
SELECT 'issues', category, CAST(issue_count AS DOUBLE) FROM (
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
  UNION ALL SELECT 'duplicates', (SELECT duplicates FROM d), 'high', total_records, period_start, period_end FROM t)
UNION ALL
SELECT 'integrity', foreign_key, CAST(integrity_percentage AS DOUBLE) FROM (
  WITH f AS (
    SELECT p.customer_id IS NULL OR c.customer_id IS NULL AS bad_c,
           p.product_id IS NULL OR d.product_id IS NULL AS bad_p
    FROM purchases p
    LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) c ON p.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT product_id FROM products) d ON p.product_id = d.product_id),
  a AS (SELECT count(*) AS n, count(*) FILTER (WHERE bad_c) AS bc, count(*) FILTER (WHERE bad_p) AS bp FROM f),
  l AS (SELECT 'customer_id' AS foreign_key, n, bc AS invalid_references FROM a UNION ALL
        SELECT 'product_id', n, bp FROM a)
  SELECT foreign_key, n AS total_references, invalid_references,
         CASE WHEN n = 0 THEN 100 ELSE CAST((20000 * (n - invalid_references) + n) // (2 * n) AS DECIMAL(38,0)) / 100 END
           AS integrity_percentage
  FROM l)
UNION ALL
SELECT 'kpis', kpi, CAST(value AS DOUBLE) FROM (
  WITH s AS (SELECT avg(CAST(amount AS DOUBLE)) AS mu, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM purchases),
  f AS (
    SELECT p.*,
           p.customer_id IS NULL OR c.customer_id IS NULL AS bad_c,
           p.product_id IS NULL OR d.product_id IS NULL AS bad_p
    FROM purchases p
    LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) c ON p.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT product_id FROM products) d ON p.product_id = d.product_id),
  a AS (
    SELECT count(*) AS n,
           coalesce(sum(CAST(transaction_id IS NULL AS INTEGER) + CAST(customer_id IS NULL AS INTEGER)
               + CAST(amount IS NULL AS INTEGER) + CAST(transaction_date IS NULL AS INTEGER)
               + CAST(product_id IS NULL AS INTEGER)), 0) AS m1,
           count(*) FILTER (WHERE abs(CAST(amount AS DOUBLE) - (SELECT mu FROM s)) > 3 * (SELECT sd FROM s)) AS m2,
           greatest(count(*) FILTER (WHERE bad_c), count(*) FILTER (WHERE bad_p)) AS m3,
           count(*) FILTER (WHERE transaction_date < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS m4
    FROM f),
  g AS (SELECT n, greatest(n - m1, 0) AS g1, greatest(n - m2, 0) AS g2, greatest(n - m3, 0) AS g3,
               greatest(n - m4, 0) AS g4 FROM a)
  SELECT kpi, CASE WHEN n = 0 THEN 100.0 ELSE CAST(tenths AS DECIMAL(38,0)) / 10 END AS value FROM (
    SELECT 'completeness' AS kpi, n, (2000 * g1 + n) // greatest(2 * n, 1) AS tenths FROM g UNION ALL
    SELECT 'accuracy', n, (2000 * g2 + n) // greatest(2 * n, 1) FROM g UNION ALL
    SELECT 'consistency', n, (2000 * g3 + n) // greatest(2 * n, 1) FROM g UNION ALL
    SELECT 'validity', n, (2000 * g4 + n) // greatest(2 * n, 1) FROM g UNION ALL
    SELECT 'overall', n, (500 * (g1 + g2 + g3 + g4) + n) // greatest(2 * n, 1) FROM g))
UNION ALL
SELECT 'dates', 'date_range_days', CAST(date_range_days AS DOUBLE) FROM (
  SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
         CAST(date_diff('day', CAST(min(transaction_date) AT TIME ZONE 'UTC' AS DATE),
                               CAST(max(transaction_date) AT TIME ZONE 'UTC' AS DATE)) + 1 AS INTEGER) AS date_range_days,
         count(*) FILTER (WHERE transaction_date > TIMESTAMPTZ '2024-04-01 00:00:00+00') AS future_dates
  FROM purchases)
UNION ALL
SELECT 'dates', 'future_dates', CAST(future_dates AS DOUBLE) FROM (
  SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
         CAST(date_diff('day', CAST(min(transaction_date) AT TIME ZONE 'UTC' AS DATE),
                               CAST(max(transaction_date) AT TIME ZONE 'UTC' AS DATE)) + 1 AS INTEGER) AS date_range_days,
         count(*) FILTER (WHERE transaction_date > TIMESTAMPTZ '2024-04-01 00:00:00+00') AS future_dates
  FROM purchases)
