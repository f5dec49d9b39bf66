-- Values holding an e-mail address or an IPv4 address (numbers 0 to 255 not touching a digit or dot).
SELECT 'shoppers.name' AS column, count(name) AS scanned,
       count(*) FILTER (WHERE regexp_matches(name, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS with_email,
       count(*) FILTER (WHERE regexp_matches(name, '(^|[^0-9.])((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])([^0-9.]|$)')) AS with_ipv4
FROM shoppers
UNION ALL
SELECT 'shoppers.email' AS column, count(email) AS scanned,
       count(*) FILTER (WHERE regexp_matches(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS with_email,
       count(*) FILTER (WHERE regexp_matches(email, '(^|[^0-9.])((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])([^0-9.]|$)')) AS with_ipv4
FROM shoppers
UNION ALL
SELECT 'access_lines.line' AS column, count(line) AS scanned,
       count(*) FILTER (WHERE regexp_matches(line, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS with_email,
       count(*) FILTER (WHERE regexp_matches(line, '(^|[^0-9.])((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])([^0-9.]|$)')) AS with_ipv4
FROM access_lines
UNION ALL
SELECT 'post_files.body' AS column, count(body) AS scanned,
       count(*) FILTER (WHERE regexp_matches(body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS with_email,
       count(*) FILTER (WHERE regexp_matches(body, '(^|[^0-9.])((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])([^0-9.]|$)')) AS with_ipv4
FROM post_files
