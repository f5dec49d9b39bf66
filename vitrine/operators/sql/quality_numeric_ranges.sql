-- Range statistics of the amount with its outlier count.
WITH s AS (SELECT min(CAST(amount AS DOUBLE)) AS mn, max(CAST(amount AS DOUBLE)) AS mx,
                  avg(CAST(amount AS DOUBLE)) AS mu, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM purchases)
SELECT 'amount' AS column_name, mn AS min_value, mx AS max_value, mu AS mean_value, sd AS stddev_value,
       (SELECT count(*) FROM purchases WHERE abs(CAST(amount AS DOUBLE) - mu) > 3 * sd) AS outlier_count
FROM s
