-- Each raw intake channel with its bucket and source row count.
SELECT source, CASE WHEN source IN ('Phone', 'Spot311 Interface') THEN source ELSE 'Other' END AS report_source,
       count(*) AS row_count
FROM request_versions GROUP BY source
