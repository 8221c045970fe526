-- City spellings equal up to case and edge blanks (inputs here are ASCII).
SELECT upper(trim(city)) AS normalized_city, list_sort(list(DISTINCT city)) AS spellings, count(*) AS row_count
FROM request_current WHERE city IS NOT NULL GROUP BY 1 HAVING count(DISTINCT city) >= 2
