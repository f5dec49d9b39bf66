-- Rows whose amount is more than three sample standard deviations from the mean.
WITH s AS (SELECT avg(CAST(amount AS DOUBLE)) AS mu, stddev_samp(CAST(amount AS DOUBLE)) AS sd FROM purchases)
SELECT transaction_id, customer_id, amount, transaction_date, product_id,
       (CAST(amount AS DOUBLE) - mu) / sd AS z_score
FROM purchases, s
WHERE abs(CAST(amount AS DOUBLE) - mu) > 3 * sd
