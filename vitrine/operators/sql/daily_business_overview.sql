-- Figures of the four feeds on every day that any of them has.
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
post_docs AS (
  SELECT file_name, TRY_CAST(body AS JSON) AS j FROM post_files WHERE json_valid(body)),
good AS (
  SELECT file_name, j FROM post_docs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.posts') = 'ARRAY'),
els AS (
  SELECT file_name, unnest(json_extract(j, '$.posts[*]')) AS el FROM good),
ps AS (
  SELECT file_name, json_extract_string(el, '$.post_id') AS post_id, json_extract_string(el, '$.user_id') AS user_id,
         json_extract_string(el, '$.content') AS content, json_extract_string(el, '$.timestamp') AS timestamp,
         CASE WHEN json_type(el, '$.likes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.likes') AS INTEGER) END AS likes,
         CASE WHEN json_type(el, '$.tags') = 'ARRAY' THEN json_extract_string(el, '$.tags[*]') END AS tags,
         json_extract_string(el, '$.platform') AS platform
  FROM els WHERE json_type(el) = 'OBJECT'),
posts AS (SELECT * FROM ps WHERE post_id IS NOT NULL),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY likes DESC NULLS LAST, file_name DESC) AS rn FROM posts)
  WHERE rn = 1),
scored AS (
  SELECT *, CASE WHEN content IS NOT NULL THEN CAST(
           len(list_filter(list_transform(regexp_extract_all(content, '\p{L}+'), lambda x: lower(x)),
                           lambda x: list_contains(['great', 'love', 'excellent', 'happy', 'perfect', 'amazing', 'good'], x)))
         - len(list_filter(list_transform(regexp_extract_all(content, '\p{L}+'), lambda x: lower(x)),
                           lambda x: list_contains(['awful', 'bad', 'broken', 'late', 'terrible', 'hate', 'poor'], x)))
         AS INTEGER) END AS sentiment_score
  FROM best),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                 THEN CASE WHEN regexp_matches(timestamp, '[T ].*(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(timestamp AS TIMESTAMPTZ)
                      ELSE TRY_CAST(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' END END AS ts
  FROM scored),
sales AS (
  SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions, sum(amount) AS revenue, count(DISTINCT customer_id) AS buyers
  FROM tx GROUP BY 1),
web AS (
  SELECT CAST(timestamp AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors, count(DISTINCT ip) AS visitors
  FROM (SELECT DISTINCT * FROM logs) GROUP BY 1),
ads AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ad_clicks, sum(cost) AS ad_cost FROM firsts GROUP BY 1),
social AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts, avg(sentiment_score) AS avg_sentiment FROM timed GROUP BY 1),
days AS (
  SELECT day FROM sales UNION SELECT day FROM web UNION SELECT day FROM ads UNION SELECT day FROM social)
SELECT days.day, coalesce(transactions, 0) AS transactions, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       coalesce(buyers, 0) AS buyers, coalesce(requests, 0) AS requests, coalesce(errors, 0) AS errors,
       coalesce(visitors, 0) AS visitors, coalesce(ad_clicks, 0) AS ad_clicks,
       CAST(coalesce(ad_cost, 0) AS DECIMAL(20,2)) AS ad_cost, coalesce(posts, 0) AS posts, avg_sentiment
FROM days
LEFT JOIN sales ON sales.day = days.day LEFT JOIN web ON web.day = days.day
LEFT JOIN ads ON ads.day = days.day LEFT JOIN social ON social.day = days.day
WHERE days.day IS NOT NULL
