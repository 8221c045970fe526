-- Values longer than their column width (after removing trailing blanks).
WITH c AS (
  SELECT unique_key, 'unique_key' AS column_name, unique_key AS v, 12 AS width FROM request_versions
  UNION ALL SELECT unique_key, 'complaint_type', complaint_type, 15 FROM request_versions
  UNION ALL SELECT unique_key, 'complaint_description', complaint_description, 255 FROM request_versions
  UNION ALL SELECT unique_key, 'owning_department', owning_department, 255 FROM request_versions
  UNION ALL SELECT unique_key, 'source', source, 255 FROM request_versions
  UNION ALL SELECT unique_key, 'status', status, 255 FROM request_versions
  UNION ALL SELECT unique_key, 'city', city, 50 FROM request_versions
)
SELECT unique_key, column_name, CAST(length(rtrim(v, ' ')) AS INTEGER) AS value_length, width
FROM c WHERE length(rtrim(v, ' ')) > width
