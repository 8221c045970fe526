-- Tickets whose versions name at least two departments.
SELECT unique_key, count(DISTINCT owning_department) AS department_count,
       list_sort(list(DISTINCT owning_department)) AS departments
FROM request_versions WHERE unique_key IS NOT NULL AND owning_department IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT owning_department) >= 2
