-- City metrics with one NULL-city group and true counts.
WITH t AS (SELECT *, trunc((epoch_us(close_date) - epoch_us(created_date)) / 86400000000.0) AS d FROM request_current)
SELECT upper(city) AS city,
       count(*) AS total_reports,
       count(*) FILTER (WHERE close_date IS NULL) AS reports_active,
       count(*) FILTER (WHERE close_date IS NOT NULL) AS reports_closed,
       count(*) FILTER (WHERE created_date = last_update_date AND close_date IS NULL) AS reports_never_opened,
       coalesce(CASE WHEN count(d) > 0 THEN CAST(sign(sum(d)::BIGINT) * ((200 * abs(sum(d)::BIGINT) + count(d)) // (2 * count(d))) * 0.01 AS DECIMAL(12,2)) END, 0)::DECIMAL(12,2) AS average_num_days_open
FROM t GROUP BY upper(city)
