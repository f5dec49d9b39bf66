-- For each catalogue product, the ten products that share its customers most unexpectedly (log-likelihood ratio).
WITH latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
  FROM purchases),
bought AS (
  SELECT DISTINCT customer_id, product_id FROM latest
  WHERE rn = 1 AND customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
buyers AS (SELECT product_id, count(*)::DOUBLE AS n FROM bought GROUP BY ALL),
total AS (SELECT count(DISTINCT customer_id)::DOUBLE AS n FROM bought),
pairs AS (
  SELECT x.product_id, y.product_id AS recommended_id, count(*) AS common_buyers
  FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL),
sizes AS (
  SELECT p.*, greatest(a.n, b.n) AS m, least(a.n, b.n) AS f, total.n AS t
  FROM pairs p JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = p.recommended_id, total
  WHERE p.common_buyers * total.n > a.n * b.n),
scored AS (
  SELECT product_id, recommended_id, common_buyers,
         2 * (common_buyers * ln(common_buyers * t / (m * f))
              + CASE WHEN m > common_buyers THEN (m - common_buyers) * ln((m - common_buyers) * t / (m * (t - f))) ELSE 0 END
              + CASE WHEN f > common_buyers THEN (f - common_buyers) * ln((f - common_buyers) * t / ((t - m) * f)) ELSE 0 END
              + CASE WHEN t - m - f + common_buyers > 0
                     THEN (t - m - f + common_buyers) * ln((t - m - f + common_buyers) * t / ((t - m) * (t - f))) ELSE 0 END) AS strength
  FROM sizes)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY strength DESC, recommended_id) AS INTEGER) AS rank,
       recommended_id, common_buyers, strength
FROM scored QUALIFY rank <= 10
