-- One row per post id: most likes (null lowest), then the greatest file name.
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
SELECT post_id, user_id, content, timestamp, likes, tags, platform FROM best
