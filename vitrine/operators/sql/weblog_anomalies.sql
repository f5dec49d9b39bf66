-- Hours far from the mean of their hour of day; hours without requests count as zeros.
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
entries AS (SELECT DISTINCT * FROM logs),
hourly AS (
  SELECT date_trunc('hour', timestamp) AS timestamp, count(*) AS request_count,
         count(*) FILTER (WHERE status >= 400) AS error_count, sum(bytes) AS total_bytes
  FROM entries GROUP BY 1),
calendar AS (
  SELECT unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp FROM hourly),
filled AS (
  SELECT c.timestamp, coalesce(request_count, 0) AS requests, coalesce(error_count, 0) AS errors
  FROM calendar c LEFT JOIN hourly h ON c.timestamp = h.timestamp),
long AS (
  SELECT timestamp, 'requests' AS metric, requests AS value FROM filled
  UNION ALL SELECT timestamp, 'errors', errors FROM filled),
scored AS (
  SELECT *, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS sd
  FROM long WINDOW w AS (PARTITION BY metric, hour(timestamp)))
SELECT timestamp, metric, value, mean, (value - mean) / sd AS z_score
FROM scored WHERE sd > 0 AND abs(value - mean) > 3 * sd
