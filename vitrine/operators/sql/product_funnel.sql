-- Each figure is counted by itself for every product.
WITH m AS (
  SELECT source, received_at, line,
         regexp_extract(line, '^(\d+\.\d+\.\d+\.\d+) - - \[([^\] ]+) ([+-]\d{4})\] "(.*?)" (\d+) (\d+) "(.*?)" "(.*?)"',
                        ['ip', 't', 'z', 'req', 'st', 'by', 'ref', 'ua']) AS g
  FROM access_lines),
p AS (
  SELECT source, received_at, line, g.ip AS ip, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') AS ts,
         string_split(g.req, ' ') AS req, TRY_CAST(g.st AS INTEGER) AS status, TRY_CAST(g.by AS BIGINT) AS bytes,
         g.ref AS referer, g.ua AS user_agent
  FROM m),
c AS (
  SELECT *, CASE WHEN trim(line) = '' THEN 'empty_line'
                 WHEN ip = '' THEN 'no_grammar_match'
                 WHEN len(req) <> 3 THEN 'request_not_three_parts'
                 WHEN ts IS NULL THEN 'invalid_time'
                 WHEN status IS NULL OR bytes IS NULL THEN 'number_out_of_range' END AS reason
  FROM p),
logs AS (
  SELECT ip, ts AS timestamp, req[1] AS method, req[2] AS path, req[3] AS protocol, status, bytes, referer, user_agent
  FROM c WHERE reason IS NULL),
raw AS (
  SELECT partition, "offset", broker_time, try(decode(value)) AS txt FROM ad_click_messages),
obj AS (
  SELECT partition, "offset", broker_time,
         CASE WHEN json_valid(txt) AND json_type(TRY_CAST(txt AS JSON)) = 'OBJECT' THEN TRY_CAST(txt AS JSON) END AS j
  FROM raw),
d AS (
  SELECT partition, "offset", broker_time,
         json_extract_string(j, '$.click_id') AS click_id, json_extract_string(j, '$.ad_id') AS ad_id,
         json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.timestamp') AS timestamp,
         json_extract_string(j, '$.page_url') AS page_url, json_extract_string(j, '$.campaign_id') AS campaign_id,
         json_extract_string(j, '$.cost_per_click') AS cost_per_click
  FROM obj),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
              THEN CASE WHEN regexp_matches(timestamp, 'T.*(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(timestamp AS TIMESTAMPTZ)
                   ELSE TRY_CAST(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS event_time,
         TRY_CAST(cost_per_click AS DECIMAL(10,2)) AS cost
  FROM d),
typed AS (
  SELECT partition, "offset", broker_time, click_id, ad_id, user_id, campaign_id, event_time, cost, page_url,
         CASE WHEN cost < 0.30 THEN 'low' WHEN cost < 0.70 THEN 'medium' ELSE 'high' END AS cost_category,
         CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, cost_per_click
  FROM t),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY broker_time, partition, "offset") AS rn
    FROM typed WHERE click_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM typed WHERE click_id IS NULL),
tx AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1),
views AS (SELECT path, ip FROM (SELECT DISTINCT * FROM logs) WHERE status < 400),
pages AS (SELECT path, count(*) AS page_views, count(DISTINCT ip) AS visitors FROM views GROUP BY path),
ads AS (
  SELECT regexp_extract(page_url, '/products/[0-9]+$') AS path, count(*) AS ad_clicks, sum(cost) AS ad_cost
  FROM firsts GROUP BY 1),
sales AS (SELECT product_id, count(*) AS purchases, sum(amount) AS revenue FROM tx GROUP BY 1)
SELECT p.product_id, name, category, coalesce(page_views, 0) AS page_views, coalesce(visitors, 0) AS visitors,
       coalesce(ad_clicks, 0) AS ad_clicks, CAST(coalesce(ad_cost, 0) AS DECIMAL(20,2)) AS ad_cost,
       coalesce(purchases, 0) AS purchases, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM products p
LEFT JOIN pages ON pages.path = '/products/' || p.product_id
LEFT JOIN ads ON ads.path = '/products/' || p.product_id
LEFT JOIN sales ON sales.product_id = p.product_id
