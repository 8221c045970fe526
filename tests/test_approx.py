"""Approximate statistics stay within their stated error bounds of the exact values."""

import pytest

from ticketlake.plans import audits
from tests.helpers import duck


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_distinct_tickets_by_day_within_five_percent_and_exact_when_small(spark, which, odd, sf001):
    d = odd if which == "odd" else sf001
    got = {r["date"]: r["approx_tickets"] for r in audits.approx_distinct_tickets_by_day(spark, d).collect()}
    _, rows = duck(d, """SELECT CAST(last_update_date AS DATE), count(DISTINCT unique_key) FROM request_versions
                         WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_days_open_quantiles_within_one_percent_of_rank(spark, which, odd, sf001):
    d = odd if which == "odd" else sf001
    got = {r["department"]: r for r in audits.approx_days_open_quantiles(spark, d).collect()}
    _, rows = duck(d, """SELECT owning_department,
                           list(CAST(trunc((epoch_us(close_date) - epoch_us(created_date)) / 86400000000.0) AS BIGINT))
                         FROM request_current WHERE close_date IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for dept, values in rows:
        values = sorted(values)
        n = len(values)
        row = got[dept]
        assert row["closed_rows"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (dept, col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (dept, col)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_heavy_tickets_bounds(spark, which, odd, sf001):
    d = odd if which == "odd" else sf001
    got = {r["unique_key"]: r for r in audits.approx_heavy_tickets(spark, d).collect()}
    _, rows = duck(d, "SELECT unique_key, count(*) FROM request_versions WHERE unique_key IS NOT NULL GROUP BY 1")
    (total,) = duck(d, "SELECT count(*) FROM request_versions")[1][0]
    exact = dict(rows)
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, r in got.items():
        assert abs(r["approx_rows"] - exact[key]) <= 0.001 * total
        assert r["share"] == pytest.approx(r["approx_rows"] / total)
