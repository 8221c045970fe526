from ticketlake.operators import metrics as M
from ticketlake.sources.tables import read_table
from ticketlake.sqlfiles import query_sql
from tests.helpers import assert_matches_sql


def test_metrics_by_city_matches_join_form(spark, odd, sf001):
    for d in (odd, sf001):
        cur = read_table(spark, d, "request_current")
        assert_matches_sql(M.metrics_by_city(cur), d, query_sql("metrics_by_city"))


def test_register_views_replace_and_parameterized_query(spark, sf0001):
    import datetime as dt

    import pytest

    from ticketlake.plans import views

    first = views.register_kpi_views(spark, sf0001).collect()
    again = views.register_kpi_views(spark, sf0001).collect()
    assert first == again
    types = {(r["view_name"], r["column_name"]): r["data_type"] for r in first}
    assert types[("metrics_by_source", "average_num_days_open")] == "decimal(22,2)"
    assert types[("metrics_by_day", "date")] == "date"
    cur = read_table(spark, sf0001, "request_current")
    with pytest.raises(Exception):
        M.register_kpi_views(spark, cur, replace=False)
    since = dt.date(2019, 1, 1)
    recent = views.run_saved_text(spark, "SELECT * FROM metrics_by_day WHERE date >= :since", since=since)
    assert all(r["date"] >= since for r in recent.collect())


def test_legacy_nulls_and_padded_key(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from ticketlake.functions.expressions import padded_key
    from ticketlake.plans.daily import clean_extract
    from ticketlake.schema import TICKET_SCHEMA

    # Made-up ticket row for the test.
    row = [("19-1", None, "", "D", None, "New", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1), None, "")]
    df = spark.createDataFrame(row, TICKET_SCHEMA)
    plain = clean_extract(df).first()
    legacy = clean_extract(df, legacy_nulls=True).first()
    assert plain["complaint_type"] is None and plain["city"] is None
    assert legacy["complaint_type"] == "None" and legacy["source"] == "None"
    assert legacy["complaint_description"] is None and legacy["city"] is None
    assert df.select(padded_key()).first()[0] == "19-1        "
    assert df.select(F.length(padded_key())).first()[0] == 12


def test_kpi_snapshot_holds_the_five_views(spark, odd):
    from decimal import Decimal

    cur = read_table(spark, odd, "request_current")
    snap = M.kpi_snapshot(cur)
    got = {}
    for r in snap.collect():
        got.setdefault(r["view_name"], []).append(tuple(r)[1:])
    expected = {
        "city": M.metrics_by_city(cur),
        "day": M.metrics_by_day(cur),
        "department": M.metrics_by_department(cur),
        "source": M.metrics_by_source(cur),
        "type": M.metrics_by_type(cur),
    }
    for view, df in expected.items():
        rows = [
            (None if r[0] is None else str(r[0]), *r[1:5], Decimal(r[5]).quantize(Decimal("0.01")))
            for r in df.collect()
        ]
        assert sorted(map(repr, got[view])) == sorted(map(repr, rows)), view
