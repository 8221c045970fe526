-- Active current tickets per department and age bucket, aged at current's newest version time.
WITH m AS (SELECT max(last_update_date) AS as_of FROM request_current),
a AS (
  SELECT owning_department, created_date,
         trunc((epoch_us(m.as_of) - epoch_us(created_date)) / 86400000000.0) AS d
  FROM request_current, m WHERE close_date IS NULL
)
SELECT owning_department AS department,
       CASE WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 30 THEN '8-30'
            WHEN d <= 90 THEN '31-90' WHEN d <= 365 THEN '91-365' ELSE '366+' END AS age_bucket,
       count(*) AS tickets, min(created_date) AS oldest_created
FROM a GROUP BY 1, 2
