-- Per export request: distinct customer rows and transactions of the customers it names.
WITH req AS (SELECT * FROM privacy_requests WHERE lower(trim(request_type)) = 'export'),
subj AS (
  SELECT request_id, customer_id FROM req WHERE customer_id IS NOT NULL
  UNION
  SELECT r.request_id, s.customer_id FROM req r JOIN shoppers s ON lower(trim(s.email)) = lower(trim(r.email))),
cs AS (SELECT s.request_id, count(*) AS n FROM subj s JOIN (SELECT DISTINCT * FROM shoppers) d
         ON s.customer_id = d.customer_id GROUP BY s.request_id),
ps AS (SELECT s.request_id, count(*) AS n FROM subj s JOIN purchases p ON s.customer_id = p.customer_id
         GROUP BY s.request_id)
SELECT r.request_id, 'shoppers' AS dataset, coalesce(cs.n, 0) AS record_count
FROM req r LEFT JOIN cs ON r.request_id = cs.request_id
UNION ALL
SELECT r.request_id, 'purchases', coalesce(ps.n, 0) FROM req r LEFT JOIN ps ON r.request_id = ps.request_id
