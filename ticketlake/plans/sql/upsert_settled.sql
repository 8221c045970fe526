-- Strict newer-wins upsert: no rows at all when staging has a NULL or repeated key.
WITH ok AS (
  SELECT count(*) = count(unique_key) AND count(*) = count(DISTINCT rtrim(unique_key, ' ')) AS valid FROM request_staging
), picked AS (
  SELECT * FROM request_staging WHERE (SELECT valid FROM ok)
), st AS (
  SELECT rtrim(unique_key, ' ') AS k, * FROM picked
), se AS (
  SELECT rtrim(unique_key, ' ') AS k, * FROM request_settled WHERE (SELECT valid FROM ok)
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
