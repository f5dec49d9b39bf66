-- Quality scores 100 * (1 - issues / rows), floored at 0, and their mean, rounded half up to one decimal.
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
  SELECT 'overall', n, (500 * (g1 + g2 + g3 + g4) + n) // greatest(2 * n, 1) FROM g)
