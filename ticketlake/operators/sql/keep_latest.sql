-- Source rows with no strictly newer version of the same non-NULL ticket.
SELECT v.* FROM request_versions v
WHERE NOT EXISTS (
  SELECT 1 FROM request_versions w
  WHERE w.unique_key = v.unique_key AND w.last_update_date > v.last_update_date
)
