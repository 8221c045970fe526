-- Current rows closed before they were created.
SELECT rtrim(unique_key, ' ') AS unique_key, created_date, close_date,
       CAST(trunc((epoch_us(created_date) - epoch_us(close_date)) / 3600000000.0) AS BIGINT) AS hours_early
FROM request_current WHERE close_date < created_date
