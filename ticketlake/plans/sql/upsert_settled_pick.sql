-- Newer-wins partial upsert of staging into settled; NULL keys set aside, one row per key picked.
WITH picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rtrim(unique_key, ' ') ORDER BY unique_key DESC NULLS LAST,
      complaint_type DESC NULLS LAST, complaint_description DESC NULLS LAST, owning_department DESC NULLS LAST,
      source DESC NULLS LAST, status DESC NULLS LAST, created_date DESC NULLS LAST, last_update_date DESC NULLS LAST,
      close_date DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM request_staging WHERE unique_key IS NOT NULL) WHERE rn = 1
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
