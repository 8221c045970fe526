-- Landing line texts that occur more than once.
SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS files, min(file_name) AS first_file, max(file_name) AS last_file
FROM landing_lines GROUP BY line HAVING count(*) > 1
