-- Source versions at or before the current mark that neither current nor history holds.
WITH m AS (SELECT max(last_update_date) AS mark FROM request_current),
held AS (
  SELECT rtrim(unique_key, ' ') AS k, last_update_date AS v FROM request_current
  UNION SELECT rtrim(unique_key, ' '), last_update_date FROM request_backlog
)
SELECT s.unique_key, s.last_update_date, s.status,
       CAST(trunc((epoch_us(m.mark) - epoch_us(s.last_update_date)) / 1000000.0) AS BIGINT) AS seconds_before_mark
FROM request_versions s, m
WHERE s.unique_key IS NOT NULL AND s.last_update_date IS NOT NULL
  AND s.last_update_date < m.mark + INTERVAL 1 SECOND
  AND NOT EXISTS (SELECT 1 FROM held WHERE held.k = s.unique_key AND held.v = s.last_update_date)
