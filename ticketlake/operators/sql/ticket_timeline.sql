-- Per ticket: creation, first and last update, versions and days to first close.
SELECT unique_key, min(created_date) AS created_date, min(last_update_date) AS first_update_date,
       max(last_update_date) AS last_update_date, count(DISTINCT last_update_date) AS distinct_versions,
       CAST(trunc((epoch_us(min(close_date)) - epoch_us(min(created_date))) / 86400000000.0) AS BIGINT) AS days_to_first_close
FROM request_versions WHERE unique_key IS NOT NULL GROUP BY 1
