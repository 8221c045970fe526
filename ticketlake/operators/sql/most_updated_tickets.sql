-- The ten tickets with most source rows.
SELECT CAST(row_number() OVER (ORDER BY n DESC, unique_key) AS INTEGER) AS rank, unique_key, n AS rows,
       n / (SELECT count(*) FROM request_versions) AS share
FROM (SELECT unique_key, count(*) AS n FROM request_versions WHERE unique_key IS NOT NULL GROUP BY 1)
ORDER BY n DESC, unique_key LIMIT 10
