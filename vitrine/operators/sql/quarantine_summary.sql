-- Rejected records per raw feed and reason.
SELECT 'dump_' || table_name AS dataset, reason, count(*) AS rejected FROM (
  WITH files AS (
    SELECT dump_file, string_agg(regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS text
    FROM dump_lines GROUP BY dump_file),
  stmts AS (
    SELECT dump_file,
           unnest(regexp_extract_all(text, '(?i)insert\s+into\s+[`"]?([A-Za-z_][A-Za-z0-9_]*)[`"]?\s+values((?:[^;'']|''[^'']*'')*)', 1)) AS tbl,
           unnest(regexp_extract_all(text, '(?i)insert\s+into\s+[`"]?([A-Za-z_][A-Za-z0-9_]*)[`"]?\s+values((?:[^;'']|''[^'']*'')*)', 2)) AS body
    FROM files),
  tuples AS (
    SELECT dump_file, lower(tbl) AS table_name, unnest(regexp_extract_all(body, '\(((?:[^()'']|''[^'']*'')*)\)', 1)) AS tup
    FROM stmts),
  vals AS (
    SELECT dump_file, table_name,
           list_transform(regexp_extract_all(tup, '(?:''[^'']*'')+|[^,\s'']+'),
                          lambda v: CASE WHEN starts_with(v, '''') THEN replace(v[2:-2], '''''', '''')
                                         WHEN upper(v) = 'NULL' THEN NULL ELSE v END) AS v
    FROM tuples),
  tx AS (
    SELECT dump_file, table_name, v,
           TRY_CAST(v[1] AS BIGINT) AS transaction_id, TRY_CAST(v[2] AS BIGINT) AS customer_id,
           TRY_CAST(v[3] AS DECIMAL(10,2)) AS amount, try_strptime(v[4], '%Y-%m-%d %H:%M:%S') AS transaction_date,
           TRY_CAST(v[5] AS BIGINT) AS product_id,
           CASE WHEN len(v) <> 5 THEN 'wrong_value_count'
                WHEN v[1] IS NULL THEN 'null_key'
                WHEN TRY_CAST(v[1] AS BIGINT) IS NULL THEN 'unreadable_transaction_id'
                WHEN v[2] IS NOT NULL AND TRY_CAST(v[2] AS BIGINT) IS NULL THEN 'unreadable_customer_id'
                WHEN v[3] IS NOT NULL AND TRY_CAST(v[3] AS DECIMAL(10,2)) IS NULL THEN 'unreadable_amount'
                WHEN v[4] IS NOT NULL AND try_strptime(v[4], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'unreadable_transaction_date'
                WHEN v[5] IS NOT NULL AND TRY_CAST(v[5] AS BIGINT) IS NULL THEN 'unreadable_product_id' END AS reason
    FROM vals WHERE table_name = 'transactions'),
  cu AS (
    SELECT dump_file, table_name, v,
           TRY_CAST(v[1] AS BIGINT) AS customer_id, v[2] AS name, v[3] AS email,
           CAST(try_strptime(v[4], '%Y-%m-%d') AS DATE) AS registration_date,
           CASE WHEN len(v) <> 4 THEN 'wrong_value_count'
                WHEN v[1] IS NULL THEN 'null_key'
                WHEN TRY_CAST(v[1] AS BIGINT) IS NULL THEN 'unreadable_customer_id'
                WHEN v[4] IS NOT NULL AND (NOT regexp_full_match(v[4], '\d{4}-\d{2}-\d{2}') OR try_strptime(v[4], '%Y-%m-%d') IS NULL)
                     THEN 'unreadable_registration_date' END AS reason
    FROM vals WHERE table_name = 'customers')
  SELECT dump_file, table_name, reason FROM tx WHERE reason IS NOT NULL
  UNION ALL
  SELECT dump_file, table_name, reason FROM cu WHERE reason IS NOT NULL
) GROUP BY 1, 2
UNION ALL
SELECT 'web_logs', reason, count(*) FROM (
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
  SELECT source, received_at, line, reason FROM c WHERE reason IS NOT NULL
) GROUP BY 1, 2
UNION ALL
SELECT 'posts', reason, count(*) FROM (
  SELECT CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' THEN 'not_a_json_object'
              ELSE 'no_posts_array' END AS reason
  FROM post_files
  WHERE NOT coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                     AND json_type(TRY_CAST(body AS JSON), '$.posts') = 'ARRAY', false)
  UNION ALL
  SELECT 'missing_post_id' FROM (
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
    SELECT * FROM els WHERE json_type(el) <> 'OBJECT' OR json_extract_string(el, '$.post_id') IS NULL)
) GROUP BY 1, 2
