-- Current rows after the legacy text hop: NULL text in the first six columns becomes 'None',
-- empty text becomes NULL; rows whose text holds '|' or a line break are lost.
WITH c AS (
  SELECT * FROM request_current
  WHERE NOT (coalesce(unique_key, '') || coalesce(complaint_type, '') || coalesce(complaint_description, '')
         || coalesce(owning_department, '') || coalesce(source, '') || coalesce(status, '') || coalesce(city, ''))
        SIMILAR TO '.*[|\n\r].*'
)
SELECT nullif(coalesce(unique_key, 'None'), '') AS unique_key, nullif(coalesce(complaint_type, 'None'), '') AS complaint_type,
       nullif(coalesce(complaint_description, 'None'), '') AS complaint_description,
       nullif(coalesce(owning_department, 'None'), '') AS owning_department, nullif(coalesce(source, 'None'), '') AS source,
       nullif(coalesce(status, 'None'), '') AS status, created_date, last_update_date, close_date, nullif(city, '') AS city
FROM c
