-- Settled rows as read back from the quoted export: empty text comes back as NULL.
SELECT nullif(unique_key, '') AS unique_key, nullif(complaint_type, '') AS complaint_type,
       nullif(complaint_description, '') AS complaint_description, nullif(owning_department, '') AS owning_department,
       nullif(source, '') AS source, nullif(status, '') AS status, created_date, last_update_date, close_date,
       nullif(city, '') AS city
FROM request_settled
