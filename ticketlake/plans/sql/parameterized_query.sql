-- Source versions of June 2019.
SELECT * FROM request_versions
WHERE last_update_date >= TIMESTAMP '2019-06-01 00:00:00' AND last_update_date < TIMESTAMP '2019-07-01 00:00:00'
