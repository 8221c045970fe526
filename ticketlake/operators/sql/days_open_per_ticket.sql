-- Whole days each closed current row stayed open.
SELECT rtrim(unique_key, ' ') AS unique_key, created_date, close_date, CAST(trunc((epoch_us(close_date) - epoch_us(created_date)) / 86400000000.0) AS BIGINT) AS days_open
FROM request_current WHERE close_date IS NOT NULL AND created_date IS NOT NULL
