-- Per campaign and UTC day over first deliveries: clicks, cost at four decimals, distinct users, half-up mean.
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
  FROM d),
typed AS (
  SELECT partition, "offset", broker_time, click_id, ad_id, user_id, campaign_id, event_time, cost,
         CASE WHEN cost < 0.30 THEN 'low' WHEN cost < 0.70 THEN 'medium' ELSE 'high' END AS cost_category,
         CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, cost_per_click
  FROM t),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY broker_time, partition, "offset") AS rn
    FROM typed WHERE click_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM typed WHERE click_id IS NULL),
totals AS (
  SELECT campaign_id, count(*) AS total_clicks, CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS total_cost,
         count(DISTINCT user_id) AS unique_users, min(event_time) AS start_date, max(event_time) AS end_date
  FROM firsts WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL GROUP BY campaign_id),
perf AS (
  SELECT *,
         CASE WHEN unique_users > 0 THEN CAST(total_clicks AS DOUBLE) / unique_users ELSE 0.0 END AS click_through_rate,
         CAST(total_cost * 100 AS HUGEINT) AS cents,
         CAST(floor((epoch_us(end_date) - epoch_us(start_date)) / 86400000000.0) AS BIGINT) AS duration_days
  FROM totals),
perf2 AS (
  SELECT *, abs(cents) // greatest(total_clicks, 1) AS q, abs(cents) % greatest(total_clicks, 1) AS r FROM perf),
perf3 AS (
  SELECT * EXCLUDE (q, r, cents),
         CASE WHEN total_clicks = 0 THEN CAST(0 AS DECIMAL(12,2))
              ELSE CAST(sign(cents) * (q + CASE WHEN 2 * r > total_clicks OR (2 * r = total_clicks AND q % 2 = 1) THEN 1 ELSE 0 END)
                        AS DECIMAL(38,0)) / 100 END AS cost_per_click
  FROM perf2)
SELECT campaign_id, y AS year, m AS month, dd AS day, count(*) AS total_clicks, CAST(sum(c4) AS DECIMAL(20,4)) AS total_cost,
       count(DISTINCT user_id) AS unique_users,
       CASE WHEN count(c4) > 0 THEN CAST(sign(sum(u)) * ((2 * abs(sum(u)) + count(c4)) // (2 * count(c4))) AS DECIMAL(38,0)) / 10000 END AS avg_cpc
FROM (SELECT campaign_id, user_id, TRY_CAST(cost_per_click AS DECIMAL(18,4)) AS c4,
             CAST(TRY_CAST(cost_per_click AS DECIMAL(18,4)) * 10000 AS HUGEINT) AS u,
             CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS y, CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS m,
             CAST(day(event_time AT TIME ZONE 'UTC') AS INTEGER) AS dd
      FROM firsts WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY campaign_id, y, m, dd
