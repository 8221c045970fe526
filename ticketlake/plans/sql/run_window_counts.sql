-- The mark advancing over all scheduled runs, with what each run extracts.
WITH RECURSIVE runs AS (
  SELECT run_id, run_ts, row_number() OVER (ORDER BY run_id) AS i FROM run_schedule
), walk(i, run_id, lo, hi, mark) AS (
  SELECT 0, NULL::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP, (SELECT max(last_update_date) FROM request_current)
  UNION ALL
  SELECT r.i, r.run_id, w.mark + INTERVAL 1 SECOND, r.run_ts,
         coalesce((SELECT max(last_update_date) FROM request_versions
                   WHERE last_update_date >= w.mark + INTERVAL 1 SECOND AND last_update_date < r.run_ts), w.mark)
  FROM walk w JOIN runs r ON r.i = w.i + 1
)
SELECT run_id, lo, hi,
       (SELECT count(*) FROM request_versions WHERE last_update_date >= lo AND last_update_date < hi) AS extracted_rows,
       (SELECT count(DISTINCT unique_key) FROM request_versions WHERE last_update_date >= lo AND last_update_date < hi) AS extracted_tickets
FROM walk WHERE i > 0
