-- Active, closed and never-opened flags per current row.
SELECT rtrim(unique_key, ' ') AS unique_key, last_update_date,
       close_date IS NULL AS is_active, close_date IS NOT NULL AS is_closed,
       coalesce(created_date = last_update_date AND close_date IS NULL, false) AS is_never_opened
FROM request_current
