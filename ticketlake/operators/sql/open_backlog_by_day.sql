-- Tickets open at the end of each day, by a range join of the calendar with each ticket's
-- version states (a state holds from its version's day until the day of the next version).
WITH r AS (
  SELECT * FROM request_versions WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL
), st AS (
  SELECT unique_key, last_update_date AS v,
         min(created_date) FILTER (WHERE close_date IS NULL) AS open_created,
         bool_or(close_date IS NULL) AS has_open
  FROM r GROUP BY 1, 2
), iv AS (
  SELECT *, lead(v) OVER (PARTITION BY unique_key ORDER BY v) AS next_v FROM st
), days AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2014-01-01', DATE '2020-07-01', INTERVAL 1 DAY) t(d)
)
SELECT days.date, count(iv.unique_key) AS open_tickets
FROM days LEFT JOIN iv
  ON iv.has_open
 AND CAST(iv.v AS DATE) <= days.date
 AND CAST(iv.open_created AS DATE) <= days.date
 AND (iv.next_v IS NULL OR CAST(iv.next_v AS DATE) > days.date)
GROUP BY days.date
