"""Audits and profiles of the ticket tables: data quality, version history and lifecycle facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.expressions import (
    is_active,
    is_closed,
    is_never_opened,
    ntz_literal,
    one_second,
    report_bucket,
    trimmed_key,
    whole_days,
    whole_hours,
    whole_seconds,
)
from ticketlake.operators.sequence import with_neighbour
from ticketlake.operators.skew import join_key_aggregates
from ticketlake.schema import COLUMN_WIDTHS, KEY, TEXT_COLUMNS, TICKET_COLUMNS, VERSION


# ---------------------------------------------------------------- per-row facts of current


def lifecycle_flags(current: DataFrame) -> DataFrame:
    """The three predicates behind every metric view, per current row."""
    return current.select(
        trimmed_key().alias(KEY),
        VERSION,
        is_active().alias("is_active"),
        is_closed().alias("is_closed"),
        is_never_opened().alias("is_never_opened"),
    )


def days_open_per_ticket(current: DataFrame) -> DataFrame:
    """Whole days open of each closed row (truncated toward zero, negative if closed first)."""
    return current.where(F.col("close_date").isNotNull() & F.col("created_date").isNotNull()).select(
        trimmed_key().alias(KEY),
        "created_date",
        "close_date",
        whole_days("close_date", "created_date").alias("days_open"),
    )


def closed_before_created(current: DataFrame) -> DataFrame:
    """Rows closed before they were created, with how many whole hours early."""
    return current.where(F.col("close_date") < F.col("created_date")).select(
        trimmed_key().alias(KEY),
        "created_date",
        "close_date",
        whole_hours("created_date", "close_date").alias("hours_early"),
    )


def city_spelling_variants(current: DataFrame) -> DataFrame:
    """City spellings equal up to case and edge white space, where more than one spelling occurs."""
    normalized = F.upper(F.regexp_replace(F.col("city"), r"^\s+|\s+$", ""))
    per_spelling = (
        current.where(F.col("city").isNotNull())
        .groupBy(normalized.alias("normalized_city"), "city")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_spelling.groupBy("normalized_city")
        .agg(
            F.sort_array(F.collect_list("city")).alias("spellings"),
            F.sum("_n").alias("row_count"),
        )
        .where(F.size("spellings") >= 2)
    )


# ---------------------------------------------------------------- source version history


def source_buckets(versions: DataFrame) -> DataFrame:
    """Each raw intake channel with its reporting bucket and source row count."""
    return versions.groupBy("source").agg(F.count(F.lit(1)).alias("row_count")).select(
        "source", report_bucket("source").alias("report_source"), "row_count"
    )


def versions_per_ticket_histogram(versions: DataFrame) -> DataFrame:
    """How many tickets have 1, 2, ... distinct versions."""
    per_key = (
        versions.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count_distinct(VERSION).alias("versions"))
    )
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("tickets"))


def most_updated_tickets(versions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` tickets with most source rows, and their share of all rows."""
    total = versions.select(F.count(F.lit(1))).scalar()
    per_key = versions.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    best = per_key.orderBy(F.col("rows").desc(), F.col(KEY).asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(KEY).asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), KEY, "rows", (F.col("rows") / total).alias("share")
    )


def department_changes(versions: DataFrame) -> DataFrame:
    """Tickets whose versions name at least two distinct departments."""
    pairs = versions.where(F.col(KEY).isNotNull() & F.col("owning_department").isNotNull()).select(
        KEY, "owning_department"
    ).distinct()
    return (
        pairs.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("department_count"),
            F.sort_array(F.collect_list("owning_department")).alias("departments"),
        )
        .where(F.col("department_count") >= 2)
    )


def ticket_timeline(versions: DataFrame) -> DataFrame:
    """Per ticket: creation, first and last update, distinct versions and days to first close."""
    agg = (
        versions.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("created_date").alias("created_date"),
            F.min(VERSION).alias("first_update_date"),
            F.max(VERSION).alias(VERSION),
            F.count_distinct(VERSION).alias("distinct_versions"),
            F.min("close_date").alias("_first_close"),
        )
    )
    return agg.select(
        KEY,
        "created_date",
        "first_update_date",
        VERSION,
        "distinct_versions",
        whole_days("_first_close", "created_date").alias("days_to_first_close"),
    )


def reopened_tickets(versions: DataFrame) -> DataFrame:
    """Tickets closed in one version and active again in a later one."""
    rows = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).select(
        KEY, VERSION, "close_date"
    )
    # tickets that never closed stay in: one of them may hold very many rows too
    closed = rows.groupBy(KEY).agg(
        F.min(F.when(F.col("close_date").isNotNull(), F.col(VERSION))).alias("closed_at"),
        F.count(F.lit(1)).alias("_rows"),
    )
    later_open = join_key_aggregates(rows, closed, KEY, "_rows").where(
        F.col("close_date").isNull() & (F.col(VERSION) > F.col("closed_at"))
    )
    return later_open.groupBy(KEY).agg(
        F.first("closed_at").alias("closed_at"),
        F.min(VERSION).alias("reopened_at"),
        F.count_distinct(VERSION).alias("reopen_count"),
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between neighbouring versions of each ticket.

    Per ticket: distinct rows with a version, ordered by version then status (NULL first).
    """
    rows = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).distinct()
    rows = rows.select(KEY, VERSION, "status")
    paired = with_neighbour(
        rows, KEY, [VERSION, "status"], ["status"], F.col(VERSION).cast("date"), "previous", "from_"
    )
    has_prev = paired.where(F.col("from_exists"))
    return has_prev.groupBy(F.col("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


# ---------------------------------------------------------------- history


def backlog_runs(history: DataFrame) -> DataFrame:
    """Per archiving run: rows, tickets, id range and oldest version added."""
    return history.groupBy("backlog_ts").agg(
        F.count(F.lit(1)).alias("archived_rows"),
        F.count_distinct(trimmed_key()).alias("distinct_tickets"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min(VERSION).alias("oldest_version"),
    )


def history_month_report(history: DataFrame, month_col: str = "update_month") -> DataFrame:
    """Per version month: rows, tickets and id range."""
    return history.groupBy(month_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(trimmed_key()).alias("distinct_tickets"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def update_month(version=VERSION):
    return F.trunc(F.col(version).cast("date"), "month")


# ---------------------------------------------------------------- cross-table checks


def high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """Oldest and newest version and row count of each table."""
    out = None
    for name, df in tables.items():
        one = df.agg(
            F.min(VERSION).alias("oldest_update_date"),
            F.max(VERSION).alias("newest_update_date"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def stored_version_keys(current: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct (trimmed key, version) pairs held in current or history."""
    cur = current.select(trimmed_key().alias("_sk"), F.col(VERSION).alias("_sv"))
    hist = history.select(trimmed_key().alias("_sk"), F.col(VERSION).alias("_sv"))
    return cur.unionByName(hist).where(F.col("_sk").isNotNull() & F.col("_sv").isNotNull()).distinct()


def late_row_audit(versions: DataFrame, current: DataFrame, history: DataFrame, mark) -> DataFrame:
    """Source versions at or before ``mark`` (+1 s) that neither current nor history holds."""
    mark_lit = ntz_literal(mark)
    cand = versions.where(
        F.col(KEY).isNotNull() & F.col(VERSION).isNotNull() & (F.col(VERSION) < mark_lit + one_second())
    )
    held = stored_version_keys(current, history)
    missing = cand.join(
        held, (F.col(KEY) == F.col("_sk")) & (F.col(VERSION) == F.col("_sv")), "left_anti"
    )
    return missing.select(
        KEY, VERSION, "status", whole_seconds(mark_lit, F.col(VERSION)).alias("seconds_before_mark")
    )


def current_source_reconciliation(current: DataFrame, versions: DataFrame) -> DataFrame:
    """How many current rows equal some source version (keys without padding, NULL equal to NULL)."""
    src = versions.select(*TICKET_COLUMNS).distinct()
    src = src.select(*[F.col(c).alias(f"_s_{c}") for c in TICKET_COLUMNS]).withColumn("_match", F.lit(True))
    cur = current.select(*TICKET_COLUMNS).withColumn(KEY, trimmed_key())
    cond = None
    for c in TICKET_COLUMNS:
        e = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = e if cond is None else cond & e
    joined = cur.join(src, cond, "left")
    matched = F.coalesce(F.col("_match"), F.lit(False))
    agg = joined.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(matched).alias("matched_rows"),
        F.count_distinct(F.when(~matched, F.col(KEY))).alias("_keys"),
        F.max(F.when(~matched & F.col(KEY).isNull(), F.lit(1)).otherwise(F.lit(0))).alias("_null_key"),
    )
    return agg.select(
        "current_rows",
        "matched_rows",
        (F.col("current_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        (F.col("_keys") + F.coalesce(F.col("_null_key"), F.lit(0))).cast("long").alias("unmatched_keys"),
    )


def settled_drift(settled: DataFrame, current: DataFrame) -> DataFrame:
    """Settled tickets whose frozen attributes or state match no current row of the ticket."""
    attrs = {
        "owning_department": "department_differs",
        "complaint_type": "type_differs",
        "city": "city_differs",
        "status": "status_differs",
    }
    s = settled.select(
        trimmed_key().alias(KEY), *[F.col(a).alias(f"_s_{a}") for a in attrs], F.col(VERSION).alias("settled_update_date")
    )
    c = current.where(F.col(KEY).isNotNull()).select(
        trimmed_key().alias("_ck"), *[F.col(a).alias(f"_c_{a}") for a in attrs], F.col(VERSION).alias("_cv")
    )
    joined = s.join(c, F.col(KEY) == F.col("_ck"), "inner")
    aggs = [
        (~F.bool_or(F.col(f"_c_{a}").eqNullSafe(F.col(f"_s_{a}")))).alias(flag) for a, flag in attrs.items()
    ]
    return joined.groupBy(KEY).agg(
        *aggs,
        F.first("settled_update_date").alias("settled_update_date"),
        F.max("_cv").alias("current_update_date"),
    )


# ---------------------------------------------------------------- widths and profiles


def width_violations(df: DataFrame) -> DataFrame:
    """One row per (row, text column) whose value, without trailing blanks, exceeds its width."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.length(F.rtrim(F.col(c))).alias("value_length"),
                F.lit(COLUMN_WIDTHS[c]).alias("width"),
            )
            for c in TEXT_COLUMNS
        ]
    )
    bad = F.filter(entries, lambda e: e["value_length"] > e["width"])
    return (
        df.select(F.col(KEY).alias("_k"), F.explode(bad).alias("_v"))
        .select(
            F.col("_k").alias(KEY),
            F.col("_v.column_name").alias("column_name"),
            F.col("_v.value_length").cast("int").alias("value_length"),
            F.col("_v.width").cast("int").alias("width"),
        )
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, empty strings, exact distinct non-NULL values, longest text."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    # narrow (column, value) rows, counted before they are shuffled; other types' text tells their values apart
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)
    ])).alias("cell"))
    values = cells.groupBy("cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty"),
        F.count("value").alias("distinct"),
        F.max(F.length("value")).alias("longest"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, c, c in text) for i, c in enumerate(df.columns)], "position int, column_name string, is_text boolean"
    )
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    # an empty table has a row for each column too
    return names.join(found, F.col("position") == F.col("column"), "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        number("rows").alias("row_count"),
        number("nulls").alias("null_count"),
        number("empty").alias("empty_count"),
        number("distinct").alias("distinct_count"),
        F.when(F.col("is_text"), F.col("longest")).cast("int").alias("max_length"),
    )


# ---------------------------------------------------------------- open backlog


def open_backlog_by_day(
    versions: DataFrame, first_day=dt.date(2014, 1, 1), last_day=dt.date(2020, 6, 30)
) -> DataFrame:
    """Tickets open at the end of each day, from the source's full version history.

    A ticket's state on day D is its latest version before D + 1 day; it is open when some row of
    that version has no close time and was created by then; rows without a creation time never count. Each version state is turned into
    a day interval [from, to] where it is the open state; the day counts come from +1/-1 deltas
    and a running sum over the (bounded) calendar.
    """
    rows = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    states = rows.groupBy(KEY, VERSION).agg(
        F.min(F.when(F.col("close_date").isNull(), F.col("created_date"))).alias("_open_created"),
    )
    nexts = with_neighbour(
        states.select(KEY, VERSION), KEY, [VERSION], [VERSION], F.col(VERSION).cast("date"), "next", "next_"
    )
    states = states.join(nexts.drop("next_exists"), [KEY, VERSION], "inner")
    start = F.greatest(F.col(VERSION).cast("date"), F.col("_open_created").cast("date"))
    end_excl = F.col("next_" + VERSION).cast("date")
    open_states = states.where(F.col("_open_created").isNotNull()).select(
        start.alias("_from"), end_excl.alias("_to")
    ).where(F.col("_to").isNull() | (F.col("_from") < F.col("_to")))
    deltas = (
        open_states.select(F.explode(F.array(
            F.struct(F.col("_from").alias("day"), F.lit(1).alias("d")),
            F.struct(F.col("_to").alias("day"), F.lit(-1).alias("d")),
        )).alias("e"))
        .select("e.day", "e.d")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("d").alias("delta"))
    )
    spark = versions.sparkSession
    first, last = first_day.isoformat(), last_day.isoformat()
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date")
    )
    before = deltas.where(F.col("day") < F.lit(first).cast("date")).agg(F.sum("delta").alias("carry"))
    in_range = calendar.join(deltas, calendar["date"] == deltas["day"], "left").select(
        "date", F.coalesce(F.col("delta"), F.lit(0)).alias("delta")
    )
    carry = F.coalesce(before.select("carry").scalar(), F.lit(0))
    running = F.sum("delta").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return in_range.select("date", (running + carry).cast("long").alias("open_tickets"))


# ---------------------------------------------------------------- backlog aging

# Age buckets of active tickets, as (label, largest whole-day age in the bucket); the last is open.
AGE_BUCKETS = [("0-1", 1), ("2-7", 7), ("8-30", 30), ("31-90", 90), ("91-365", 365), ("366+", None)]


def age_bucket(days) -> Column:
    out = None
    for label, top in AGE_BUCKETS:
        if top is None:
            out = out.otherwise(F.lit(label))
        elif out is None:
            out = F.when(days <= top, F.lit(label))
        else:
            out = out.when(days <= top, F.lit(label))
    return out


def active_backlog_aging(current: DataFrame, as_of) -> DataFrame:
    """Active tickets per department and age bucket (whole days since creation at ``as_of``)."""
    active = current.where(F.col("close_date").isNull())
    days = whole_days(ntz_literal(as_of), F.col("created_date"))
    return active.groupBy(
        F.col("owning_department").alias("department"), age_bucket(days).alias("age_bucket")
    ).agg(F.count(F.lit(1)).alias("tickets"), F.min("created_date").alias("oldest_created"))
