-- Rows written per gold and serving table.
SELECT 'gold_transactions' AS table_name, (SELECT count(*) FROM (
    WITH d AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                   customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
        FROM purchases) WHERE rn = 1),
    g AS (
      SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent, count(*) AS transaction_count,
             sum(CAST(amount * 100 AS HUGEINT)) AS cents, count(amount) AS n
      FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id)
    SELECT CAST(d.transaction_id AS VARCHAR) AS transaction_id, CAST(d.customer_id AS VARCHAR) AS customer_id,
           d.amount, d.transaction_date,
           CAST(year(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
           CAST(day(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS day,
           CAST(hour(d.transaction_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
           coalesce(d.amount > 1000, false) AS is_high_value,
           g.total_spent, g.transaction_count,
           CASE WHEN g.n > 0 THEN CAST(sign(g.cents) * ((2 * abs(g.cents) + g.n) // (2 * g.n)) AS DECIMAL(38,0)) / 100 END
             AS avg_transaction_value
    FROM d LEFT JOIN g ON d.customer_id = g.customer_id
  )) AS rows_written
UNION ALL
SELECT 'gold_web_logs' AS table_name, (SELECT count(*) FROM (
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
      FROM c WHERE reason IS NULL)
    SELECT date_trunc('hour', timestamp) AS timestamp, CAST(year(date_trunc('hour', timestamp)) AS INTEGER) AS year,
           CAST(month(date_trunc('hour', timestamp)) AS INTEGER) AS month, CAST(day(date_trunc('hour', timestamp)) AS INTEGER) AS day,
           CAST(hour(date_trunc('hour', timestamp)) AS INTEGER) AS hour, count(*) AS request_count,
           count(*) FILTER (WHERE status >= 400) AS error_count, sum(bytes) AS total_bytes, count(DISTINCT ip) AS unique_visitors
    FROM (SELECT DISTINCT * FROM logs) GROUP BY 1
  )) AS rows_written
UNION ALL
SELECT 'gold_posts' AS table_name, (SELECT count(*) FROM (
    WITH docs AS (
      SELECT file_name, TRY_CAST(body AS JSON) AS j FROM post_files WHERE json_valid(body)),
    good AS (
      SELECT file_name, j FROM docs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.posts') = 'ARRAY'),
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
      FROM scored)
    SELECT post_id, user_id, content, ts AS timestamp,
           CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(ts AT TIME ZONE 'UTC') AS INTEGER) AS month,
           CAST(day(ts AT TIME ZONE 'UTC') AS INTEGER) AS day, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
           CAST(coalesce(len(tags), 0) AS INTEGER) AS tag_count, CAST(length(content) AS INTEGER) AS content_length, sentiment_score
    FROM timed
  )) AS rows_written
UNION ALL
SELECT 'gold_advertising' AS table_name, (SELECT count(*) FROM (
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
  )) AS rows_written
UNION ALL
SELECT 'serving_transactions' AS table_name, (SELECT count(*) FROM (
    SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(customer_id AS VARCHAR) AS customer_id,
           amount, transaction_date, amount > 1000 AS is_high_value
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST) AS rn
      FROM purchases)
    WHERE rn = 1 AND customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
  )) AS rows_written
UNION ALL
SELECT 'serving_web_logs' AS table_name, (SELECT count(*) FROM (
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
      FROM c WHERE reason IS NULL)
    SELECT date_trunc('hour', timestamp) AS timestamp, CAST(year(date_trunc('hour', timestamp)) AS INTEGER) AS year,
           CAST(month(date_trunc('hour', timestamp)) AS INTEGER) AS month, CAST(day(date_trunc('hour', timestamp)) AS INTEGER) AS day,
           CAST(hour(date_trunc('hour', timestamp)) AS INTEGER) AS hour, count(*) AS request_count,
           count(*) FILTER (WHERE status >= 400) AS error_count, sum(bytes) AS total_bytes, count(DISTINCT ip) AS unique_visitors
    FROM (SELECT DISTINCT * FROM logs) GROUP BY 1
  )) AS rows_written
UNION ALL
SELECT 'serving_campaigns' AS table_name, (SELECT count(*) FROM (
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
    SELECT * FROM totals
  )) AS rows_written
