"""Scalar expressions against exact Python arithmetic (property tests)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlake.functions.expressions import render_time, rounded_mean, whole_days, whole_hours, whole_seconds


def _exact_mean(s: int, n: int) -> Decimal:
    if n == 0:
        return Decimal("0.00")
    return (Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)), min_size=1, max_size=40))
def test_rounded_mean_rounds_once_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [_exact_mean(s, n) for s, n in pairs]


def test_rounded_mean_known_traps(spark):
    rows = [(1, 201), (23, 40), (-1, 200), (1, 200), (-3, 2), (0, 0), (5, 3)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [_exact_mean(s, n) for s, n in rows]
    assert got[0] == Decimal("0.00") and got[1] == Decimal("0.58") and got[2] == Decimal("-0.01")


_TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_TIMES, _TIMES), min_size=1, max_size=30))
def test_whole_units_truncate_toward_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(whole_days("b", "a"), whole_hours("b", "a"), whole_seconds("b", "a")).collect()
    for (a, b), (d, h, s) in zip(pairs, got):
        delta = b - a
        micros = delta // dt.timedelta(microseconds=1)

        def trunc(unit):
            q = abs(micros) // unit
            return q if micros >= 0 else -q

        assert (d, h, s) == (trunc(86_400_000_000), trunc(3_600_000_000), trunc(1_000_000))


def test_render_time_pads_fraction_to_six_digits(spark):
    rows = [(dt.datetime(2019, 1, 2, 3, 4, 5),), (dt.datetime(2019, 1, 2, 3, 4, 5, 120000),), (dt.datetime(2019, 1, 2, 3, 4, 5, 7),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(render_time("t")).collect()] == [
        "2019-01-02 03:04:05",
        "2019-01-02 03:04:05.120000",
        "2019-01-02 03:04:05.000007",
    ]
