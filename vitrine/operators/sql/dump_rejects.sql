-- Customers and transactions tuples that fail their load, with the first failed rule.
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
