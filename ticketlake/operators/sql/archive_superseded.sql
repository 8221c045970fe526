-- Source rows that a strictly newer version supersedes, stamped with the first run time.
SELECT (SELECT run_ts FROM run_schedule ORDER BY run_id LIMIT 1) AS backlog_ts, v.*
FROM request_versions v
WHERE EXISTS (
  SELECT 1 FROM request_versions w
  WHERE w.unique_key = v.unique_key AND w.last_update_date > v.last_update_date
)
