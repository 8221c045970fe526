"""Metric jobs over the current table (and over the stored history, as of a past moment)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import metrics as M
from ticketlake.operators.versions import tickets_as_of
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.session import new_work_dir
from ticketlake.sources.tables import read_table, write_table

DEFAULT_AS_OF = dt.datetime(2019, 1, 1)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_current")


def metrics_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle metrics per upper-cased city, NULL city split into fragments as the classic view does."""
    return M.metrics_by_city(_current(spark, tables_dir))


def metrics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle metrics per creation day; the by-day view the settling lag is computed from."""
    return M.metrics_by_day(_current(spark, tables_dir))


def metrics_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle metrics per owning department (exact text), NULL department split."""
    return M.metrics_by_department(_current(spark, tables_dir))


def metrics_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle metrics per complaint type (exact text), NULL type split."""
    return M.metrics_by_type(_current(spark, tables_dir))


def metrics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle metrics per intake-channel bucket, summing per-channel measures (means too)."""
    return M.metrics_by_source(_current(spark, tables_dir))


def metrics_by_city_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City metrics with all NULL-city rows in one group and true counts."""
    return M.metrics_by_city_merged(_current(spark, tables_dir))


def metrics_by_source_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket metrics with true counts and one mean over each bucket's closed rows."""
    return M.metrics_by_source_weighted(_current(spark, tables_dir))


def metrics_by_created_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort metrics per month of creation, for monthly reporting."""
    return M.metrics_by_created_month(_current(spark, tables_dir))


def metrics_by_department_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per (department, complaint type) pair; NULL is an ordinary value."""
    return M.metrics_by_department_and_type(_current(spark, tables_dir))


def settling_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a transfer holds rows back: truncated mean of the by-day rounded means."""
    return M.settling_lag(_current(spark, tables_dir))


def kpi_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute all five views in one pass, write them as one snapshot table and return it."""
    path = out_dir or f"{new_work_dir(spark, 'kpi_snapshot')}/snapshot"
    write_table(M.kpi_snapshot(_current(spark, tables_dir)), path)
    return spark.read.parquet(path)


def register_kpi_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the five metric views over current and describe their columns."""
    return M.register_kpi_views(spark, _current(spark, tables_dir))


# The daily extract as a saved text: it names its two time bounds.
EXTRACT_TEXT = f"""SELECT {", ".join(TICKET_COLUMNS)} FROM request_versions
WHERE last_update_date >= :lower AND last_update_date < :upper"""
EXTRACT_VALUES = {"lower": dt.datetime(2019, 6, 1), "upper": dt.datetime(2019, 7, 1)}


def run_saved_text(spark: SparkSession, text: str, **values) -> DataFrame:
    """Run SQL with named run-time values (``:name`` markers), never by formatting text into it.

    E.g. ``run_saved_text(spark, "SELECT * FROM metrics_by_day WHERE date >= :since",
    since=datetime.date(2019, 6, 1))`` after :func:`register_kpi_views`. Times have no zone, like the tickets'.
    """

    def literal(value):
        if isinstance(value, dt.datetime):
            return F.expr(f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'")
        return value

    return spark.sql(text, args={name: literal(value) for name, value in values.items()})


def save_query(spark: SparkSession, name: str, text: str, **types: str) -> None:
    """Make a saved text a table function of SQL, with its named values as parameters in the given order.

    E.g. ``save_query(spark, "extract_between", EXTRACT_TEXT, lower="timestamp_ntz", upper="timestamp_ntz")``, then
    ``SELECT * FROM extract_between(lower => ..., upper => ...)``. It lasts as long as the session. A marker in the
    text that ``types`` does not name is an error.
    """
    unknown = set(re.findall(r"(?<![:\w]):(\w+)", text)) - set(types)
    if unknown:
        raise ValueError(f"no type given for {', '.join(sorted(unknown))}")
    # parameters get names that no column has
    body = re.sub(r"(?<![:\w]):(\w+)", rf"{name}.\1", text)
    parameters = ", ".join(f"{parameter} {kind}" for parameter, kind in types.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE RETURN {body}")


def parameterized_query(spark: SparkSession, tables_dir: str, text: str = EXTRACT_TEXT, **values) -> DataFrame:
    """Run a saved text over the source (view ``request_versions``) with values given at run time.

    By default it selects the versions between two times. A name in the text without a value is an error.
    """
    read_table(spark, tables_dir, "request_versions").createOrReplaceTempView("request_versions")
    if text == EXTRACT_TEXT:
        values = EXTRACT_VALUES | values
    return run_saved_text(spark, text, **values)


def tickets_as_of_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each ticket's stored version(s) newest just before ``as_of`` (current and history)."""
    cur = _current(spark, tables_dir)
    hist = read_table(spark, tables_dir, "request_backlog")
    return tickets_as_of(cur, hist, as_of)


def metrics_by_city_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """City metrics as they stood at ``as_of``, from the stored version history."""
    return M.metrics_by_city(tickets_as_of_job(spark, tables_dir, as_of))
