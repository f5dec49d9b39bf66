-- Non-null values and those failing their format: placeholder transaction dates, unreadable click
-- times and costs, and e-mails without one '@', text before it and a dot inside the text after it.
WITH raw AS (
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
  FROM d)
SELECT 'transactions' AS dataset, 'transaction_date' AS column_name, count(transaction_date) AS checked,
       count(*) FILTER (WHERE transaction_date < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS format_errors
FROM purchases
UNION ALL
SELECT 'clicks', 'timestamp', count(timestamp), count(*) FILTER (WHERE timestamp IS NOT NULL AND event_time IS NULL) FROM t
UNION ALL
SELECT 'clicks', 'cost_per_click', count(cost_per_click), count(*) FILTER (WHERE cost_per_click IS NOT NULL AND cost IS NULL) FROM t
UNION ALL
SELECT 'shoppers', 'email', count(email),
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'))
FROM shoppers
