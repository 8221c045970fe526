"""Forecasts use only what was known, and beat repeating the count of four weeks before."""

import datetime as dt

from pyspark.sql import functions as F

from ticketlake.operators.outlook import first_reports, forecast_new_reports
from ticketlake.plans import audits
from ticketlake.sources.tables import read_table
from tests.helpers import assert_same_bag, duck

ACTUAL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY last_update_date,
    complaint_type DESC NULLS LAST, complaint_description DESC NULLS LAST, owning_department DESC NULLS LAST, source DESC NULLS LAST,
    status DESC NULLS LAST, created_date DESC NULLS LAST, close_date DESC NULLS LAST, city DESC NULLS LAST) AS n
  FROM request_versions WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL
), firsts AS (SELECT owning_department AS department, CAST(created_date AS DATE) AS date, last_update_date AS v FROM ordered WHERE n = 1
), departments AS (SELECT DISTINCT department FROM firsts WHERE v < '2020-05-04'
), days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-05-04', DATE '2020-06-01', INTERVAL 1 DAY) t(d))
SELECT d.department, days.date, count(f.date) AS actual_reports,
       (SELECT count(*) FROM firsts b WHERE b.department IS NOT DISTINCT FROM d.department AND b.date = days.date - 28) AS before
FROM departments d CROSS JOIN days LEFT JOIN firsts f ON f.department IS NOT DISTINCT FROM d.department AND f.date = days.date
GROUP BY d.department, days.date
"""


def test_forecast_beats_the_count_of_four_weeks_before(spark, odd, sf001):
    for tables in (odd, sf001):
        rows = duck(tables, ACTUAL)[1]
        found = audits.forecast_new_reports(spark, tables).collect()
        assert {(r["department"], r["date"]): r["actual_reports"] for r in found} == {r[:2]: r[2] for r in rows}
        assert len(found) == len(rows) and min(r["predicted_reports"] for r in found) >= 0
        error = sum((r["predicted_reports"] - r["actual_reports"]) ** 2 for r in found)
        assert error <= sum((before - actual) ** 2 for _, _, actual, before in rows)


def test_later_rows_change_no_forecast(spark, odd):
    versions = read_table(spark, odd, "request_versions")
    day = dt.date(2020, 5, 4)
    earlier = versions.where(F.col("last_update_date") < "2020-05-04")
    columns = ["department", "date", "predicted_reports"]
    assert_same_bag(forecast_new_reports(versions, day).select(columns), forecast_new_reports(earlier, day).select(columns).collect())
    assert first_reports(versions).count() == versions.where("unique_key is not null and last_update_date is not null").select("unique_key").distinct().count()
