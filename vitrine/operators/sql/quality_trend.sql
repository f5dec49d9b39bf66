-- Per UTC day: outliers (judged on the whole table) and the direction of each day's scores.
WITH s AS (SELECT avg(CAST(amount AS DOUBLE)) AS mu, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM purchases),
f AS (
  SELECT p.*,
         p.customer_id IS NULL OR c.customer_id IS NULL AS bad_c,
         p.product_id IS NULL OR d.product_id IS NULL AS bad_p
  FROM purchases p
  LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) c ON p.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) d ON p.product_id = d.product_id
  WHERE p.transaction_date IS NOT NULL),
a AS (
  SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         coalesce(sum(CAST(transaction_id IS NULL AS INTEGER) + CAST(customer_id IS NULL AS INTEGER)
             + CAST(amount IS NULL AS INTEGER) + CAST(product_id IS NULL AS INTEGER)), 0) AS m1,
         count(*) FILTER (WHERE abs(CAST(amount AS DOUBLE) - (SELECT mu FROM s)) > 3 * (SELECT sd FROM s)) AS m2,
         greatest(count(*) FILTER (WHERE bad_c), count(*) FILTER (WHERE bad_p)) AS m3,
         count(*) FILTER (WHERE transaction_date < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS m4
  FROM f GROUP BY 1),
k AS (
  SELECT day, m2 AS anomaly_count,
         (2000 * greatest(n - m1, 0) + n) // (2 * n) AS c1, (2000 * greatest(n - m2, 0) + n) // (2 * n) AS c2,
         (2000 * greatest(n - m3, 0) + n) // (2 * n) AS c3, (2000 * greatest(n - m4, 0) + n) // (2 * n) AS c4
  FROM a)
SELECT day, anomaly_count,
  CASE WHEN lag(c1) OVER w IS NULL OR c1 = lag(c1) OVER w THEN 'flat' WHEN c1 > lag(c1) OVER w THEN 'up' ELSE 'down' END AS completeness_trend,
  CASE WHEN lag(c2) OVER w IS NULL OR c2 = lag(c2) OVER w THEN 'flat' WHEN c2 > lag(c2) OVER w THEN 'up' ELSE 'down' END AS accuracy_trend,
  CASE WHEN lag(c3) OVER w IS NULL OR c3 = lag(c3) OVER w THEN 'flat' WHEN c3 > lag(c3) OVER w THEN 'up' ELSE 'down' END AS consistency_trend,
  CASE WHEN lag(c4) OVER w IS NULL OR c4 = lag(c4) OVER w THEN 'flat' WHEN c4 > lag(c4) OVER w THEN 'up' ELSE 'down' END AS validity_trend
FROM k WINDOW w AS (ORDER BY day)
