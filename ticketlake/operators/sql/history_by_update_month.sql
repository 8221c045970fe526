-- History per version month.
SELECT CAST(date_trunc('month', last_update_date) AS DATE) AS update_month, count(*) AS row_count,
       count(DISTINCT rtrim(unique_key, ' ')) AS distinct_tickets, min(id) AS min_id, max(id) AS max_id
FROM request_backlog GROUP BY 1
