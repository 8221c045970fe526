-- Columns in which a ticket's state differs from its previous one.
WITH state AS (
  SELECT * FROM request_versions WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_key, last_update_date
    ORDER BY complaint_type DESC NULLS LAST,
             complaint_description DESC NULLS LAST,
             owning_department DESC NULLS LAST,
             source DESC NULLS LAST,
             status DESC NULLS LAST,
             created_date DESC NULLS LAST,
             close_date DESC NULLS LAST,
             city DESC NULLS LAST) = 1
), pair AS (
  SELECT unique_key, last_update_date AS updated, state AS new, lag(state) OVER (PARTITION BY unique_key ORDER BY last_update_date) AS old
  FROM state QUALIFY lag(last_update_date) OVER (PARTITION BY unique_key ORDER BY last_update_date) IS NOT NULL
)
SELECT unique_key, updated AS changed_at, 'complaint_type' AS column_name, old.complaint_type AS old_value, new.complaint_type AS new_value
FROM pair WHERE old.complaint_type IS DISTINCT FROM new.complaint_type
UNION ALL
SELECT unique_key, updated AS changed_at, 'complaint_description' AS column_name, old.complaint_description AS old_value, new.complaint_description AS new_value
FROM pair WHERE old.complaint_description IS DISTINCT FROM new.complaint_description
UNION ALL
SELECT unique_key, updated AS changed_at, 'owning_department' AS column_name, old.owning_department AS old_value, new.owning_department AS new_value
FROM pair WHERE old.owning_department IS DISTINCT FROM new.owning_department
UNION ALL
SELECT unique_key, updated AS changed_at, 'source' AS column_name, old.source AS old_value, new.source AS new_value
FROM pair WHERE old.source IS DISTINCT FROM new.source
UNION ALL
SELECT unique_key, updated AS changed_at, 'status' AS column_name, old.status AS old_value, new.status AS new_value
FROM pair WHERE old.status IS DISTINCT FROM new.status
UNION ALL
SELECT unique_key, updated AS changed_at, 'created_date' AS column_name, replace(strftime(old.created_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS old_value, replace(strftime(new.created_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS new_value
FROM pair WHERE old.created_date IS DISTINCT FROM new.created_date
UNION ALL
SELECT unique_key, updated AS changed_at, 'close_date' AS column_name, replace(strftime(old.close_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS old_value, replace(strftime(new.close_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS new_value
FROM pair WHERE old.close_date IS DISTINCT FROM new.close_date
UNION ALL
SELECT unique_key, updated AS changed_at, 'city' AS column_name, old.city AS old_value, new.city AS new_value
FROM pair WHERE old.city IS DISTINCT FROM new.city
