-- One transfer: settling window of current staged, one row per key, upserted into settled.
WITH lagv AS (
  SELECT CAST(trunc(sum(m * 100)::BIGINT / (count(*) * 100.0)) AS INTEGER) AS lag_days FROM (
    SELECT coalesce(CASE WHEN count(d) > 0 THEN CAST(sign(sum(d)::BIGINT) * ((200 * abs(sum(d)::BIGINT) + count(d)) // (2 * count(d))) * 0.01 AS DECIMAL(12,2)) END, 0) AS m
    FROM (SELECT CAST(created_date AS DATE) AS k, trunc((epoch_us(close_date) - epoch_us(created_date)) / 86400000000.0) AS d FROM request_current) GROUP BY k)
), run1 AS (SELECT * FROM run_schedule ORDER BY run_id LIMIT 1),
bounds AS (
  SELECT coalesce((SELECT max(last_update_date) FROM request_staging),
                  (SELECT min(last_update_date) FROM request_current) + INTERVAL 1 SECOND) AS lo,
         CAST(run1.run_date - (SELECT lag_days FROM lagv) * INTERVAL 1 DAY AS TIMESTAMP) AS hi
  FROM run1
), staged AS (
  SELECT unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM request_current, bounds WHERE last_update_date >= bounds.lo AND last_update_date < bounds.hi
), picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rtrim(unique_key, ' ') ORDER BY unique_key DESC NULLS LAST,
      complaint_type DESC NULLS LAST, complaint_description DESC NULLS LAST, owning_department DESC NULLS LAST,
      source DESC NULLS LAST, status DESC NULLS LAST, created_date DESC NULLS LAST, last_update_date DESC NULLS LAST,
      close_date DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM staged WHERE unique_key IS NOT NULL) WHERE rn = 1
), st AS (
  SELECT rtrim(unique_key, ' ') AS k, * FROM picked
), se AS (
  SELECT rtrim(unique_key, ' ') AS k, * FROM request_settled
)
SELECT se.k AS unique_key, se.complaint_type, se.complaint_description, se.owning_department, se.source,
       CASE WHEN se.last_update_date < st.last_update_date THEN st.status ELSE se.status END AS status,
       se.created_date,
       CASE WHEN se.last_update_date < st.last_update_date THEN st.last_update_date ELSE se.last_update_date END AS last_update_date,
       CASE WHEN se.last_update_date < st.last_update_date THEN st.close_date ELSE se.close_date END AS close_date,
       se.city
FROM se LEFT JOIN st ON se.k = st.k
UNION ALL
SELECT st.k, st.complaint_type, st.complaint_description, st.owning_department, st.source, st.status,
       st.created_date, st.last_update_date, st.close_date, st.city
FROM st WHERE NOT EXISTS (SELECT 1 FROM se WHERE se.k = st.k)
