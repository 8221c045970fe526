-- Settled tickets whose frozen attributes or state match no current row of the ticket.
WITH s AS (SELECT rtrim(unique_key, ' ') AS k, * FROM request_settled),
c AS (SELECT rtrim(unique_key, ' ') AS k, * FROM request_current WHERE unique_key IS NOT NULL)
SELECT s.k AS unique_key,
       NOT bool_or(c.owning_department IS NOT DISTINCT FROM s.owning_department) AS department_differs,
       NOT bool_or(c.complaint_type IS NOT DISTINCT FROM s.complaint_type) AS type_differs,
       NOT bool_or(c.city IS NOT DISTINCT FROM s.city) AS city_differs,
       NOT bool_or(c.status IS NOT DISTINCT FROM s.status) AS status_differs,
       any_value(s.last_update_date) AS settled_update_date,
       max(c.last_update_date) AS current_update_date
FROM s JOIN c ON s.k = c.k GROUP BY s.k
