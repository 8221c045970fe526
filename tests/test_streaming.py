"""The daily cycle over a stream of landing files equals its loads and transfers one after another."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag
from ticketlake.plans.daily import Layout, load_lines, read_history, read_tickets, transfer_run
from ticketlake.plans.loads import given_state
from ticketlake.sources.landing import run_date_of_file
from ticketlake.streaming.jobs import continuous_load_and_transfer, run_file_stream, streaming_metrics_by_day


def test_daily_cycle_equals_runs_in_turn_across_restarts(spark, odd):
    root = tempfile.mkdtemp(prefix="cycle-")
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet").withColumn("day", run_date_of_file(F.col("file_name")))
    dates = [r[0] for r in lines.select("day").distinct().orderBy("day").collect()]
    dates = [*dates[:2], dates[len(dates) // 2], dates[-1]]  # with days that have no run between them
    arrive = lambda some: some.drop("day").repartition(3).write.mode("append").parquet(f"{root}/landing")
    cycle = lambda **kw: continuous_load_and_transfer(spark, f"{root}/landing", given_state(odd), f"{root}/load", 2, **kw)

    # half of the third day's lines come with the first two days, the others after a restart
    half = F.col("line_number") % 2 == 0
    arrive(lines.where(F.col("day").isin(dates[:2]) | ((F.col("day") == dates[2]) & half)))
    cycle(hold_last_date=True)
    arrive(lines.where((F.col("day") == dates[3]) | ((F.col("day") == dates[2]) & ~half)))
    final = cycle()
    assert cycle() == final

    layout, state = Layout(f"{root}/in-turn"), given_state(odd)
    for day in dates:
        state, _ = load_lines(spark, lines.where(F.col("day") == day).drop("day"), state, layout, str(day))
        state, _ = transfer_run(spark, state, day, layout, str(day))
    for name in ("current", "staging", "settled"):
        got, expected = read_tickets(spark, getattr(final, name)), read_tickets(spark, getattr(state, name))
        assert_same_bag(got, expected.collect())
    got, expected = read_history(spark, final.history), read_history(spark, state.history)
    assert_same_bag(got.drop("id"), expected.drop("id").collect())
    assert got.select("id").distinct().count() == got.count()

    arrive(lines.where(F.col("day") == dates[0]).limit(1))
    with pytest.raises(ValueError, match="run date that is done"):
        cycle()


def test_waiting_files_make_up_one_batch(spark):
    root = tempfile.mkdtemp(prefix="waiting-")
    spark.range(0, 130, 1, 130).write.parquet(f"{root}/in")

    def sizes(name, **limit):
        seen = []
        run_file_stream(spark, f"{root}/in", "id long", f"{root}/{name}", lambda batch, _: seen.append(batch.count()), **limit)
        return seen

    assert sizes("all") == [130]
    assert sizes("some", files_per_batch=100) == [100, 30]


def test_daily_cycle_takes_many_files_in_at_once(spark, odd):
    """130 files with the (empty, so bad) lines of two dates become a few files in the inbox."""
    root = tempfile.mkdtemp(prefix="many-")
    name = F.concat(F.lit("landing/ds=2019-07-0"), F.col("id") % 2 + 2, F.lit("/extract-000.txt"))
    lines = spark.range(0, 130, 1, 130).select(name.alias("file_name"), F.col("id").alias("line_number"), F.lit("").alias("line"))
    lines.write.parquet(f"{root}/landing")
    continuous_load_and_transfer(spark, f"{root}/landing", given_state(odd), f"{root}/load")
    assert [f for f in os.listdir(f"{root}/load/_stream/commits") if not f.startswith(".")] == ["0"]
    files = [f for _, _, names in os.walk(f"{root}/load/inbox") for f in names if f.endswith(".parquet")]
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    assert spark.read.parquet(f"{root}/load/quarantine/lines").count() == 130


def test_metrics_by_day_are_updated_once_for_many_waiting_files(spark, odd):
    """130 made-up new tickets, each in a file of its own, all created on a day that no other ticket has."""
    root = tempfile.mkdtemp(prefix="days-")
    key = F.concat(F.lit("99-"), F.lpad(F.col("id").cast("string"), 8, "0"))
    line = F.concat(key, F.lit("|TYPE|text|Dept|Phone|Open|2031-01-02 03:04:05|2031-01-02 03:04:05||CITY"))
    name = F.lit("landing/ds=2031-01-03/extract-000.txt")
    lines = spark.range(0, 130, 1, 130).select(name.alias("file_name"), F.col("id").alias("line_number"), line.alias("line"))
    lines.write.parquet(f"{root}/landing")
    days = streaming_metrics_by_day(spark, f"{root}/landing", given_state(odd), f"{root}/load")
    assert os.listdir(f"{root}/load/metric_state") == ["batch=0"]
    new = days.where("date = DATE '2031-01-02'").first()
    assert (new["total_reports"], new["reports_active"], new["reports_never_opened"]) == (130, 130, 130)
