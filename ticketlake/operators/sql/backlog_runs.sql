-- History per archiving run.
SELECT backlog_ts, count(*) AS archived_rows, count(DISTINCT rtrim(unique_key, ' ')) AS distinct_tickets,
       min(id) AS min_id, max(id) AS max_id, min(last_update_date) AS oldest_version
FROM request_backlog GROUP BY 1
