-- Status changes between neighbouring distinct versions of each ticket.
WITH r AS (SELECT DISTINCT * FROM request_versions WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL),
s AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY unique_key ORDER BY last_update_date, status NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions FROM s WHERE rn > 1 GROUP BY 1, 2
