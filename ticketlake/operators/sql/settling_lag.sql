-- Truncated unweighted mean of the by-day view's rounded means.
WITH t AS (SELECT *, CAST(created_date AS DATE) AS k, trunc((epoch_us(close_date) - epoch_us(created_date)) / 86400000000.0) AS d FROM request_current),
days AS (
  SELECT k, coalesce(CASE WHEN count(d) > 0 THEN CAST(sign(sum(d)::BIGINT) * ((200 * abs(sum(d)::BIGINT) + count(d)) // (2 * count(d))) * 0.01 AS DECIMAL(12,2)) END, 0)::DECIMAL(12,2) AS m FROM t GROUP BY k
)
SELECT CAST(trunc(sum(m * 100)::BIGINT / (count(*) * 100.0)) AS INTEGER) AS lag_days FROM days
