-- Rows written per silver table: enriched transactions, hour-of-day web-log metrics and posts.
SELECT 'transactions' AS dataset, (SELECT count(*) FROM purchases) AS rows_written
UNION ALL
SELECT 'web_logs' AS dataset, (SELECT count(*) FROM (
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
    SELECT CAST(hour(timestamp) AS INTEGER) AS hour, method, status >= 400 AS is_error, count(*) AS request_count,
           sum(bytes) AS total_bytes, count(DISTINCT ip) AS unique_visitors
    FROM logs GROUP BY 1, 2, 3
  )) AS rows_written
UNION ALL
SELECT 'posts' AS dataset, (SELECT count(*) FROM (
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
      FROM best)
    SELECT * FROM posts
  )) AS rows_written
