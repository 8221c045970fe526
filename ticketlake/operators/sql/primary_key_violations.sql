-- Keys breaking a unique non-NULL key in staging and current.
SELECT 'request_staging' AS table_name, rtrim(unique_key, ' ') AS unique_key, count(*) AS row_count
FROM request_staging GROUP BY 2 HAVING count(*) > 1 OR rtrim(unique_key, ' ') IS NULL
UNION ALL
SELECT 'request_current', rtrim(unique_key, ' '), count(*)
FROM request_current GROUP BY 2 HAVING count(*) > 1 OR rtrim(unique_key, ' ') IS NULL
