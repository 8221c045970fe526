-- Landing lines with surplus separators in the description, read from both ends.
WITH line AS (
  SELECT file_name, line_number, string_split(line, '|') AS f, len(f) AS n FROM landing_lines WHERE n > 10
), field AS (
  SELECT file_name, line_number, nullif(f[1], '') AS unique_key, nullif(f[2], '') AS complaint_type,
         array_to_string(f[3:n - 7], '|') AS complaint_description, nullif(f[n - 6], '') AS owning_department,
         nullif(f[n - 5], '') AS source, nullif(f[n - 4], '') AS status,
         list_transform(f[n - 3:n - 1], lambda t: if(regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?'),
                                              try_cast(t AS TIMESTAMP), NULL)) AS times,
         f[n - 1] = '' AS never_closed, nullif(f[n], '') AS city
  FROM line
)
SELECT file_name, line_number, unique_key, complaint_type, complaint_description, owning_department, source, status,
       times[1] AS created_date, times[2] AS last_update_date, times[3] AS close_date, city
FROM field
WHERE times[1] IS NOT NULL AND times[2] IS NOT NULL AND (never_closed OR times[3] IS NOT NULL)
  AND NOT coalesce(regexp_full_match(status, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?'), false)
  AND coalesce(length(rtrim(unique_key, ' ')), 0) <= 12 AND coalesce(length(rtrim(complaint_type, ' ')), 0) <= 15
  AND length(rtrim(complaint_description, ' ')) <= 255 AND coalesce(length(rtrim(owning_department, ' ')), 0) <= 255
  AND coalesce(length(rtrim(source, ' ')), 0) <= 255 AND coalesce(length(rtrim(status, ' ')), 0) <= 255
  AND coalesce(length(rtrim(city, ' ')), 0) <= 50
