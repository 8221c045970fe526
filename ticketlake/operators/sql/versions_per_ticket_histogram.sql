-- Distribution of distinct versions per ticket.
SELECT versions, count(*) AS tickets FROM (
  SELECT unique_key, count(DISTINCT last_update_date) AS versions FROM request_versions
  WHERE unique_key IS NOT NULL GROUP BY 1
) GROUP BY 1
