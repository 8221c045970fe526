-- Per table and column: rows, NULLs, empty strings, distinct non-NULL values, longest text.
SELECT 'request_versions' AS table_name, 'unique_key' AS column_name, count(*) AS row_count, count(*) - count(unique_key) AS null_count, count(*) FILTER (WHERE unique_key = '') AS empty_count, count(DISTINCT unique_key) AS distinct_count, CAST(max(length(unique_key)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_versions' AS table_name, 'complaint_type' AS column_name, count(*) AS row_count, count(*) - count(complaint_type) AS null_count, count(*) FILTER (WHERE complaint_type = '') AS empty_count, count(DISTINCT complaint_type) AS distinct_count, CAST(max(length(complaint_type)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_versions' AS table_name, 'complaint_description' AS column_name, count(*) AS row_count, count(*) - count(complaint_description) AS null_count, count(*) FILTER (WHERE complaint_description = '') AS empty_count, count(DISTINCT complaint_description) AS distinct_count, CAST(max(length(complaint_description)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_versions' AS table_name, 'owning_department' AS column_name, count(*) AS row_count, count(*) - count(owning_department) AS null_count, count(*) FILTER (WHERE owning_department = '') AS empty_count, count(DISTINCT owning_department) AS distinct_count, CAST(max(length(owning_department)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_versions' AS table_name, 'source' AS column_name, count(*) AS row_count, count(*) - count(source) AS null_count, count(*) FILTER (WHERE source = '') AS empty_count, count(DISTINCT source) AS distinct_count, CAST(max(length(source)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_versions' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status = '') AS empty_count, count(DISTINCT status) AS distinct_count, CAST(max(length(status)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_versions', 'created_date', count(*), count(*) - count(created_date), 0, count(DISTINCT created_date), CAST(NULL AS INTEGER) FROM request_versions
UNION ALL
SELECT 'request_versions', 'last_update_date', count(*), count(*) - count(last_update_date), 0, count(DISTINCT last_update_date), CAST(NULL AS INTEGER) FROM request_versions
UNION ALL
SELECT 'request_versions', 'close_date', count(*), count(*) - count(close_date), 0, count(DISTINCT close_date), CAST(NULL AS INTEGER) FROM request_versions
UNION ALL
SELECT 'request_versions' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(*) FILTER (WHERE city = '') AS empty_count, count(DISTINCT city) AS distinct_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM request_versions
UNION ALL
SELECT 'request_current' AS table_name, 'unique_key' AS column_name, count(*) AS row_count, count(*) - count(unique_key) AS null_count, count(*) FILTER (WHERE unique_key = '') AS empty_count, count(DISTINCT unique_key) AS distinct_count, CAST(max(length(unique_key)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_current' AS table_name, 'complaint_type' AS column_name, count(*) AS row_count, count(*) - count(complaint_type) AS null_count, count(*) FILTER (WHERE complaint_type = '') AS empty_count, count(DISTINCT complaint_type) AS distinct_count, CAST(max(length(complaint_type)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_current' AS table_name, 'complaint_description' AS column_name, count(*) AS row_count, count(*) - count(complaint_description) AS null_count, count(*) FILTER (WHERE complaint_description = '') AS empty_count, count(DISTINCT complaint_description) AS distinct_count, CAST(max(length(complaint_description)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_current' AS table_name, 'owning_department' AS column_name, count(*) AS row_count, count(*) - count(owning_department) AS null_count, count(*) FILTER (WHERE owning_department = '') AS empty_count, count(DISTINCT owning_department) AS distinct_count, CAST(max(length(owning_department)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_current' AS table_name, 'source' AS column_name, count(*) AS row_count, count(*) - count(source) AS null_count, count(*) FILTER (WHERE source = '') AS empty_count, count(DISTINCT source) AS distinct_count, CAST(max(length(source)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_current' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status = '') AS empty_count, count(DISTINCT status) AS distinct_count, CAST(max(length(status)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_current', 'created_date', count(*), count(*) - count(created_date), 0, count(DISTINCT created_date), CAST(NULL AS INTEGER) FROM request_current
UNION ALL
SELECT 'request_current', 'last_update_date', count(*), count(*) - count(last_update_date), 0, count(DISTINCT last_update_date), CAST(NULL AS INTEGER) FROM request_current
UNION ALL
SELECT 'request_current', 'close_date', count(*), count(*) - count(close_date), 0, count(DISTINCT close_date), CAST(NULL AS INTEGER) FROM request_current
UNION ALL
SELECT 'request_current' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(*) FILTER (WHERE city = '') AS empty_count, count(DISTINCT city) AS distinct_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM request_current
UNION ALL
SELECT 'request_backlog', 'id', count(*), count(*) - count(id), 0, count(DISTINCT id), CAST(NULL AS INTEGER) FROM request_backlog
UNION ALL
SELECT 'request_backlog', 'backlog_ts', count(*), count(*) - count(backlog_ts), 0, count(DISTINCT backlog_ts), CAST(NULL AS INTEGER) FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'unique_key' AS column_name, count(*) AS row_count, count(*) - count(unique_key) AS null_count, count(*) FILTER (WHERE unique_key = '') AS empty_count, count(DISTINCT unique_key) AS distinct_count, CAST(max(length(unique_key)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'complaint_type' AS column_name, count(*) AS row_count, count(*) - count(complaint_type) AS null_count, count(*) FILTER (WHERE complaint_type = '') AS empty_count, count(DISTINCT complaint_type) AS distinct_count, CAST(max(length(complaint_type)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'complaint_description' AS column_name, count(*) AS row_count, count(*) - count(complaint_description) AS null_count, count(*) FILTER (WHERE complaint_description = '') AS empty_count, count(DISTINCT complaint_description) AS distinct_count, CAST(max(length(complaint_description)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'owning_department' AS column_name, count(*) AS row_count, count(*) - count(owning_department) AS null_count, count(*) FILTER (WHERE owning_department = '') AS empty_count, count(DISTINCT owning_department) AS distinct_count, CAST(max(length(owning_department)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'source' AS column_name, count(*) AS row_count, count(*) - count(source) AS null_count, count(*) FILTER (WHERE source = '') AS empty_count, count(DISTINCT source) AS distinct_count, CAST(max(length(source)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status = '') AS empty_count, count(DISTINCT status) AS distinct_count, CAST(max(length(status)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_backlog', 'created_date', count(*), count(*) - count(created_date), 0, count(DISTINCT created_date), CAST(NULL AS INTEGER) FROM request_backlog
UNION ALL
SELECT 'request_backlog', 'last_update_date', count(*), count(*) - count(last_update_date), 0, count(DISTINCT last_update_date), CAST(NULL AS INTEGER) FROM request_backlog
UNION ALL
SELECT 'request_backlog', 'close_date', count(*), count(*) - count(close_date), 0, count(DISTINCT close_date), CAST(NULL AS INTEGER) FROM request_backlog
UNION ALL
SELECT 'request_backlog' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(*) FILTER (WHERE city = '') AS empty_count, count(DISTINCT city) AS distinct_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM request_backlog
UNION ALL
SELECT 'request_staging' AS table_name, 'unique_key' AS column_name, count(*) AS row_count, count(*) - count(unique_key) AS null_count, count(*) FILTER (WHERE unique_key = '') AS empty_count, count(DISTINCT unique_key) AS distinct_count, CAST(max(length(unique_key)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_staging' AS table_name, 'complaint_type' AS column_name, count(*) AS row_count, count(*) - count(complaint_type) AS null_count, count(*) FILTER (WHERE complaint_type = '') AS empty_count, count(DISTINCT complaint_type) AS distinct_count, CAST(max(length(complaint_type)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_staging' AS table_name, 'complaint_description' AS column_name, count(*) AS row_count, count(*) - count(complaint_description) AS null_count, count(*) FILTER (WHERE complaint_description = '') AS empty_count, count(DISTINCT complaint_description) AS distinct_count, CAST(max(length(complaint_description)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_staging' AS table_name, 'owning_department' AS column_name, count(*) AS row_count, count(*) - count(owning_department) AS null_count, count(*) FILTER (WHERE owning_department = '') AS empty_count, count(DISTINCT owning_department) AS distinct_count, CAST(max(length(owning_department)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_staging' AS table_name, 'source' AS column_name, count(*) AS row_count, count(*) - count(source) AS null_count, count(*) FILTER (WHERE source = '') AS empty_count, count(DISTINCT source) AS distinct_count, CAST(max(length(source)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_staging' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status = '') AS empty_count, count(DISTINCT status) AS distinct_count, CAST(max(length(status)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_staging', 'created_date', count(*), count(*) - count(created_date), 0, count(DISTINCT created_date), CAST(NULL AS INTEGER) FROM request_staging
UNION ALL
SELECT 'request_staging', 'last_update_date', count(*), count(*) - count(last_update_date), 0, count(DISTINCT last_update_date), CAST(NULL AS INTEGER) FROM request_staging
UNION ALL
SELECT 'request_staging', 'close_date', count(*), count(*) - count(close_date), 0, count(DISTINCT close_date), CAST(NULL AS INTEGER) FROM request_staging
UNION ALL
SELECT 'request_staging' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(*) FILTER (WHERE city = '') AS empty_count, count(DISTINCT city) AS distinct_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM request_staging
UNION ALL
SELECT 'request_settled' AS table_name, 'unique_key' AS column_name, count(*) AS row_count, count(*) - count(unique_key) AS null_count, count(*) FILTER (WHERE unique_key = '') AS empty_count, count(DISTINCT unique_key) AS distinct_count, CAST(max(length(unique_key)) AS INTEGER) AS max_length FROM request_settled
UNION ALL
SELECT 'request_settled' AS table_name, 'complaint_type' AS column_name, count(*) AS row_count, count(*) - count(complaint_type) AS null_count, count(*) FILTER (WHERE complaint_type = '') AS empty_count, count(DISTINCT complaint_type) AS distinct_count, CAST(max(length(complaint_type)) AS INTEGER) AS max_length FROM request_settled
UNION ALL
SELECT 'request_settled' AS table_name, 'complaint_description' AS column_name, count(*) AS row_count, count(*) - count(complaint_description) AS null_count, count(*) FILTER (WHERE complaint_description = '') AS empty_count, count(DISTINCT complaint_description) AS distinct_count, CAST(max(length(complaint_description)) AS INTEGER) AS max_length FROM request_settled
UNION ALL
SELECT 'request_settled' AS table_name, 'owning_department' AS column_name, count(*) AS row_count, count(*) - count(owning_department) AS null_count, count(*) FILTER (WHERE owning_department = '') AS empty_count, count(DISTINCT owning_department) AS distinct_count, CAST(max(length(owning_department)) AS INTEGER) AS max_length FROM request_settled
UNION ALL
SELECT 'request_settled' AS table_name, 'source' AS column_name, count(*) AS row_count, count(*) - count(source) AS null_count, count(*) FILTER (WHERE source = '') AS empty_count, count(DISTINCT source) AS distinct_count, CAST(max(length(source)) AS INTEGER) AS max_length FROM request_settled
UNION ALL
SELECT 'request_settled' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (WHERE status = '') AS empty_count, count(DISTINCT status) AS distinct_count, CAST(max(length(status)) AS INTEGER) AS max_length FROM request_settled
UNION ALL
SELECT 'request_settled', 'created_date', count(*), count(*) - count(created_date), 0, count(DISTINCT created_date), CAST(NULL AS INTEGER) FROM request_settled
UNION ALL
SELECT 'request_settled', 'last_update_date', count(*), count(*) - count(last_update_date), 0, count(DISTINCT last_update_date), CAST(NULL AS INTEGER) FROM request_settled
UNION ALL
SELECT 'request_settled', 'close_date', count(*), count(*) - count(close_date), 0, count(DISTINCT close_date), CAST(NULL AS INTEGER) FROM request_settled
UNION ALL
SELECT 'request_settled' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(*) FILTER (WHERE city = '') AS empty_count, count(DISTINCT city) AS distinct_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM request_settled
