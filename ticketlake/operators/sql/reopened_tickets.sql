-- Tickets closed in one version and active again in a later one.
WITH r AS (SELECT * FROM request_versions WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL),
c AS (SELECT unique_key, min(last_update_date) AS closed_at FROM r WHERE close_date IS NOT NULL GROUP BY 1)
SELECT c.unique_key, c.closed_at, min(r.last_update_date) AS reopened_at, count(DISTINCT r.last_update_date) AS reopen_count
FROM c JOIN r ON r.unique_key = c.unique_key AND r.close_date IS NULL AND r.last_update_date > c.closed_at
GROUP BY 1, 2
