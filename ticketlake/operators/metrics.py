"""Lifecycle metrics of tickets: the five KPI views and their variants.

Every view is one scan and one conditional aggregate (``count_if`` per predicate), so Spark
combines partial aggregates map-side and shuffles one small row per group and task. The
classic form of these views joins four grouped subqueries per view; it gives the same rows
except for the NULL group, which a plain-equality join cannot match and therefore splits into
up to four fragments. ``split_null_group`` reproduces those fragments from the one aggregated
NULL row (no join needed); the ``*_merged``/``weighted`` variants give the corrected numbers.

Measures of a group:

* ``total_reports`` - rows (city) or non-NULL keys (the other views),
* ``reports_active`` / ``reports_closed`` - rows without / with a close time,
* ``reports_never_opened`` - active rows never updated since creation,
* ``average_num_days_open`` - mean whole days open over closed rows, rounded once to two
  places, halves away from zero; 0.00 when the group has no closed row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import (
    days_open,
    is_active,
    is_closed,
    is_never_opened,
    report_bucket,
    rounded_mean,
)
from ticketlake.schema import MEASURES

COUNTS = ["reports_active", "reports_closed", "reports_never_opened"]
MEAN = "average_num_days_open"
MEAN_TYPE = "decimal(12,2)"
SUMMED_MEAN_TYPE = "decimal(22,2)"

VIEW_NAMES = ["city", "day", "department", "source", "type"]


def lifecycle_aggregates() -> list[Column]:
    """Raw per-group aggregates: rows, the three predicate counts, and days-open sum and count."""
    d = days_open()
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_active()).alias("reports_active"),
        F.count_if(is_closed()).alias("reports_closed"),
        F.count_if(is_never_opened()).alias("reports_never_opened"),
        F.sum(d).alias("_days_sum"),
        F.count(d).alias("_days_n"),
    ]


def lifecycle_metrics(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group ``df`` by ``keys`` (NULL is an ordinary group) and compute the five measures."""
    agg = df.groupBy(*keys).agg(*lifecycle_aggregates())
    key_names = [c for c in agg.columns if c not in {"_rows", "_days_sum", "_days_n", *COUNTS}]
    return agg.select(
        *key_names,
        F.col("_rows").alias("total_reports"),
        *COUNTS,
        rounded_mean(F.col("_days_sum"), F.col("_days_n")).alias(MEAN),
    )


def split_null_group(metrics: DataFrame, key: str, count_rows, carry: list[str] | None = None) -> DataFrame:
    """Expand the NULL-key group into the fragments of the join-based view definition.

    The NULL group becomes one row with the total (its rows if ``count_rows``, else 0, since the
    key itself is counted), zero counts and its mean; plus, per predicate some NULL-key row
    meets, a row with NULL total, that predicate's count (0 unless ``count_rows``), other counts
    0 and mean 0.00. Non-NULL groups are unchanged. ``count_rows`` is a bool or a boolean column;
    ``carry`` columns are copied. Adds ``_part`` to order the fragments.
    """
    rows_mode = F.lit(count_rows) if isinstance(count_rows, bool) else count_rows
    zero = F.lit(0).cast("long")
    zero_mean = F.lit(Decimal("0.00")).cast(MEAN_TYPE)
    null_total = F.lit(None).cast("long")

    def entry(part, total, active, closed, never, mean, keep):
        return F.struct(
            F.lit(part).alias("_part"),
            total.alias("total_reports"),
            active.alias("reports_active"),
            closed.alias("reports_closed"),
            never.alias("reports_never_opened"),
            mean.alias(MEAN),
            keep.alias("_keep"),
        )

    def shown(c):
        return F.when(rows_mode, F.col(c)).otherwise(zero)

    a, c, n = F.col("reports_active"), F.col("reports_closed"), F.col("reports_never_opened")
    own = entry(0, F.col("total_reports"), a, c, n, F.col(MEAN), F.lit(True))
    null_parts = F.array(
        entry(0, shown("total_reports"), zero, zero, zero, F.col(MEAN), F.lit(True)),
        entry(1, null_total, shown("reports_active"), zero, zero, zero_mean, a > 0),
        entry(2, null_total, zero, shown("reports_closed"), zero, zero_mean, c > 0),
        entry(3, null_total, zero, zero, shown("reports_never_opened"), zero_mean, n > 0),
    )
    parts = F.when(F.col(key).isNotNull(), F.array(own)).otherwise(F.filter(null_parts, lambda x: x["_keep"]))
    carry = carry or []
    exploded = metrics.select(*carry, F.col(key), F.explode(parts).alias("_m"))
    return exploded.select(*carry, key, "_m._part", *[f"_m.{m}" for m in MEASURES])


def _sorted(df: DataFrame, key: str, descending: bool = False) -> DataFrame:
    order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    return df.orderBy(order, F.col("_part")).drop("_part")


def metrics_by_city(current: DataFrame) -> DataFrame:
    """Per upper-cased (untrimmed) city; NULL city is labelled 'NULL' and split as the classic view does."""
    m = lifecycle_metrics(current, F.upper("city").alias("city"))
    m = split_null_group(m, "city", count_rows=True)
    m = m.orderBy(F.col("city").asc_nulls_last(), F.col("_part")).drop("_part")
    return m.select(F.coalesce(F.col("city"), F.lit("NULL")).alias("city"), *MEASURES)


def metrics_by_day(current: DataFrame) -> DataFrame:
    """Per calendar date of creation; only days with tickets appear."""
    m = lifecycle_metrics(current, F.col("created_date").cast("date").alias("date"))
    return _sorted(split_null_group(m, "date", count_rows=False), "date")


def metrics_by_department(current: DataFrame) -> DataFrame:
    """Per owning department (exact text), NULL department split as the classic view does."""
    m = lifecycle_metrics(current, F.col("owning_department").alias("department"))
    return _sorted(split_null_group(m, "department", count_rows=False), "department")


def metrics_by_type(current: DataFrame) -> DataFrame:
    """Per complaint type (exact text), NULL type split as the classic view does."""
    m = lifecycle_metrics(current, "complaint_type")
    return _sorted(split_null_group(m, "complaint_type", count_rows=False), "complaint_type")


def per_source_metrics(current: DataFrame) -> DataFrame:
    """Measures per raw intake channel (exact text), NULL source split into fragments."""
    m = lifecycle_metrics(current, "source")
    return split_null_group(m, "source", count_rows=False)


def metrics_by_source(current: DataFrame) -> DataFrame:
    """Per reporting bucket, summing the per-source measures (the mean too, as the classic view does)."""
    raw = per_source_metrics(current)
    out = raw.groupBy(report_bucket("source").alias("report_source")).agg(
        *[F.sum(c).alias(c) for c in MEASURES]
    )
    return out.orderBy(F.col("report_source").desc())


def metrics_by_city_merged(current: DataFrame) -> DataFrame:
    """City metrics with every NULL-city row in one group (city NULL) with true counts."""
    return lifecycle_metrics(current, F.upper("city").alias("city"))


def metrics_by_source_weighted(current: DataFrame) -> DataFrame:
    """Bucket metrics with true counts and one mean over each bucket's closed rows."""
    return lifecycle_metrics(current, report_bucket("source").alias("report_source"))


def metrics_by_created_month(current: DataFrame) -> DataFrame:
    """Cohort metrics per month of creation (first day of the month)."""
    month = F.trunc(F.col("created_date").cast("date"), "month").alias("month")
    return lifecycle_metrics(current, month)


def metrics_by_department_and_type(current: DataFrame) -> DataFrame:
    """Metrics per (department, complaint type); NULL is an ordinary value in either column."""
    return lifecycle_metrics(current, F.col("owning_department").alias("department"), "complaint_type")


def kpi_snapshot(current: DataFrame) -> DataFrame:
    """All five views in one long table (``view_name``, ``group_key`` as text, five measures).

    One scan and one aggregation serve all five views: every row is expanded into its five view
    keys, and partial aggregation collapses that expansion before the shuffle.
    """
    keys = F.array(
        F.struct(F.lit("city").alias("view_name"), F.upper("city").alias("k")),
        F.struct(F.lit("day").alias("view_name"), F.col("created_date").cast("date").cast("string").alias("k")),
        F.struct(F.lit("department").alias("view_name"), F.col("owning_department").alias("k")),
        F.struct(F.lit("source").alias("view_name"), F.col("source").alias("k")),
        F.struct(F.lit("type").alias("view_name"), F.col("complaint_type").alias("k")),
    )
    stacked = current.select(F.inline(keys), "created_date", "last_update_date", "close_date")
    m = lifecycle_metrics(stacked, "view_name", "k")
    e = split_null_group(m, "k", F.col("view_name") == "city", carry=["view_name"])
    # One more (small) aggregation over the aggregated rows: the source view sums its raw
    # channels into buckets; every other row is its own group (fragments kept apart by _part).
    is_source = F.col("view_name") == "source"
    regrouped = e.groupBy(
        "view_name",
        F.when(is_source, report_bucket("k")).otherwise(F.col("k")).alias("k"),
        F.when(is_source, F.lit(0)).otherwise(F.col("_part")).alias("_part"),
    ).agg(*[F.sum(c).alias(c) for c in MEASURES])
    label = F.when(F.col("view_name") == "city", F.coalesce(F.col("k"), F.lit("NULL"))).otherwise(F.col("k"))
    return regrouped.select(
        "view_name",
        label.alias("group_key"),
        *[F.col(c).cast("long").alias(c) for c in MEASURES[:-1]],
        F.col(MEAN).cast(SUMMED_MEAN_TYPE).alias(MEAN),
    )


def register_kpi_views(spark: SparkSession, current: DataFrame, replace: bool = True) -> DataFrame:
    """Create (or replace) the five views over ``current`` (evaluated on read) and describe them.

    With ``replace=False`` registering fails when a view of that name exists. Returns one row per
    view column: view_name, 1-based position, column_name, data_type.
    """
    views = {
        "metrics_by_city": metrics_by_city(current),
        "metrics_by_day": metrics_by_day(current),
        "metrics_by_department": metrics_by_department(current),
        "metrics_by_source": metrics_by_source(current),
        "metrics_by_type": metrics_by_type(current),
    }
    rows = []
    for name, df in views.items():
        if replace:
            df.createOrReplaceTempView(name)
        else:
            df.createTempView(name)
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "view_name string, position int, column_name string, data_type string")


def settling_lag(current: DataFrame) -> DataFrame:
    """One row, ``lag_days``: the unweighted mean of the by-day view's rounded means, truncated.

    Summed in cents and divided with integer division, so 3.99 gives 3 and -0.5 gives 0 with no
    rounding on the way. An empty table raises an error when the row is computed.
    """
    by_day = metrics_by_day(current)
    cents = (F.col(MEAN) * 100).cast("long")
    agg = by_day.agg(F.sum(cents).alias("_cents"), F.count(F.lit(1)).alias("_days"))
    lag = F.when(
        F.col("_days") == 0, F.raise_error(F.lit("settling lag of an empty current table"))
    ).otherwise(F.call_function("div", F.col("_cents"), F.col("_days") * 100))
    return agg.select(lag.cast("int").alias("lag_days"))


# ------------------------------------------------------------------ additive metric state
#
# The raw aggregates (rows, three counts, days-open sum and count) add up, so a view can be kept
# up to date from the rows entering and leaving the current table instead of a full recount.

STATE_COLUMNS = ["_rows", "reports_active", "reports_closed", "reports_never_opened", "_days_sum", "_days_n"]


def metric_state(rows: DataFrame, key: Column, sign: int = 1) -> DataFrame:
    """Raw additive aggregates per group ``k`` (multiplied by ``sign`` for removed rows)."""
    agg = rows.groupBy(key.alias("k")).agg(*lifecycle_aggregates())
    return agg.select(
        "k", *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast("long").alias(c) for c in STATE_COLUMNS]
    )


def merge_metric_state(state: DataFrame, *deltas: DataFrame) -> DataFrame:
    """Sum the state and its deltas per group; groups left without rows disappear."""
    out = state
    for d in deltas:
        out = out.unionByName(d)
    return out.groupBy("k").agg(*[F.sum(c).cast("long").alias(c) for c in STATE_COLUMNS]).where(
        F.col("_rows") != 0
    )


def _from_state(state: DataFrame, key_name: str) -> DataFrame:
    return state.select(
        F.col("k").alias(key_name),
        F.col("_rows").alias("total_reports"),
        *COUNTS,
        rounded_mean(F.col("_days_sum"), F.col("_days_n")).alias(MEAN),
    )


def city_key() -> Column:
    """Group key of the city view: the city upper-cased, untrimmed."""
    return F.upper("city")


def day_key() -> Column:
    """Group key of the by-day view: the calendar date of creation."""
    return F.col("created_date").cast("date")


def city_view_from_state(state: DataFrame) -> DataFrame:
    """metrics_by_city from its additive state (keyed by upper-cased city)."""
    m = split_null_group(_from_state(state, "city"), "city", count_rows=True)
    m = m.orderBy(F.col("city").asc_nulls_last(), F.col("_part")).drop("_part")
    return m.select(F.coalesce(F.col("city"), F.lit("NULL")).alias("city"), *MEASURES)


def day_view_from_state(state: DataFrame) -> DataFrame:
    """metrics_by_day from its additive state (keyed by creation date)."""
    return _sorted(split_null_group(_from_state(state, "date"), "date", count_rows=False), "date")
