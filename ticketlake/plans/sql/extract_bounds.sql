-- Each scheduled run's extract window from current's high-water mark.
SELECT run_id,
       coalesce((SELECT max(last_update_date) FROM request_current) + INTERVAL 1 SECOND,
                CAST(start_date - INTERVAL 1 DAY AS TIMESTAMP)) AS lo,
       run_ts AS hi
FROM run_schedule
