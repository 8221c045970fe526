-- Per landed file: lines, bad lines, version range and late rows.
WITH p AS (
  SELECT file_name, line_number, line, string_split(line, '|') AS f FROM landing_lines
), t AS (
  SELECT *, len(f) AS n,
         nullif(f[1], '') AS unique_key, nullif(f[2], '') AS complaint_type, nullif(f[3], '') AS complaint_description,
         nullif(f[4], '') AS owning_department, nullif(f[5], '') AS source, nullif(f[6], '') AS status,
         nullif(f[7], '') AS c7, nullif(f[8], '') AS c8, nullif(f[9], '') AS c9, nullif(f[10], '') AS city
  FROM p
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(c7, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(c7 AS TIMESTAMP) END AS created_date,
    CASE WHEN regexp_full_match(c8, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(c8 AS TIMESTAMP) END AS last_update_date,
    CASE WHEN regexp_full_match(c9, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(c9 AS TIMESTAMP) END AS close_date
  FROM t
), r AS (
  SELECT *, CASE
      WHEN line = '' THEN 'empty'
      WHEN n <> 10 THEN 'field_count'
      WHEN (c7 IS NOT NULL AND created_date IS NULL) OR (c8 IS NOT NULL AND last_update_date IS NULL)
        OR (c9 IS NOT NULL AND close_date IS NULL) THEN 'bad_time'
      WHEN (coalesce(length(rtrim(unique_key, ' ')) > 12, false) OR coalesce(length(rtrim(complaint_type, ' ')) > 15, false)
   OR coalesce(length(rtrim(complaint_description, ' ')) > 255, false) OR coalesce(length(rtrim(owning_department, ' ')) > 255, false)
   OR coalesce(length(rtrim(source, ' ')) > 255, false) OR coalesce(length(rtrim(status, ' ')) > 255, false)
   OR coalesce(length(rtrim(city, ' ')) > 50, false)) THEN 'too_wide'
    END AS reason
  FROM v
)
SELECT file_name, CAST(regexp_extract(file_name, 'ds=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS run_date,
       count(*) AS line_count, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       min(last_update_date) FILTER (WHERE reason IS NULL) AS oldest_update_date,
       max(last_update_date) FILTER (WHERE reason IS NULL) AS newest_update_date,
       count(*) FILTER (WHERE reason IS NULL AND last_update_date <
         CAST(CAST(regexp_extract(file_name, 'ds=(\d{4}-\d{2}-\d{2})', 1) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)) AS late_rows
FROM r GROUP BY file_name
