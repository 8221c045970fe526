-- Each history row with the newest current version of its ticket.
WITH c AS (SELECT rtrim(unique_key, ' ') AS k, max(last_update_date) AS m FROM request_current WHERE unique_key IS NOT NULL GROUP BY 1)
SELECT h.id, rtrim(h.unique_key, ' ') AS unique_key, h.last_update_date, c.m AS current_update_date,
       coalesce(c.m > h.last_update_date, false) AS superseded
FROM request_backlog h LEFT JOIN c ON rtrim(h.unique_key, ' ') = c.k
