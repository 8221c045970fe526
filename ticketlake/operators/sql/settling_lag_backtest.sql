-- For lags of 0 to 90 days: versions taken as settled, and those whose ticket changed later.
WITH version AS (
  SELECT DISTINCT unique_key, last_update_date AS updated FROM request_versions
  WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL
), step AS (
  SELECT updated, lead(updated) OVER (PARTITION BY unique_key ORDER BY updated) AS later, max(updated) OVER () AS latest FROM version
), lags AS (
  SELECT range::INTEGER AS lag_days FROM range(91)
), counted AS (
  SELECT lag_days, count(updated) AS staged_versions, count(later) AS changed_later
  FROM lags LEFT JOIN step ON updated + to_days(lag_days) <= latest AND (later IS NULL OR later >= updated + to_days(lag_days))
  GROUP BY lag_days
)
SELECT *, if(staged_versions = 0, 0, changed_later / staged_versions) AS changed_share FROM counted
