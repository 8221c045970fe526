-- Tickets occurring in more than one current row.
SELECT rtrim(unique_key, ' ') AS unique_key, count(*) AS row_count,
       count(DISTINCT last_update_date) AS distinct_versions, max(last_update_date) AS newest_update_date
FROM request_current WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
