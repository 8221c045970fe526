"""A ticket's states over time: what changed, how long it stayed, and how often it changes late.

A ticket has one state per update time: of its rows with that time the greatest, comparing columns
in table order with NULL lowest. Rows without key or update time have no place in that order and are
left out. Neighbouring states are found without one window per ticket, so a ticket with a large share of all
rows is no burden (see :mod:`ticketlake.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.expressions import render_time
from ticketlake.operators.sequence import with_neighbour
from ticketlake.operators.skew import FEW_ROWS, split_hot_keys
from ticketlake.schema import KEY, TICKET_COLUMNS, TIME_COLUMNS, VERSION

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _day() -> Column:
    return F.col(VERSION).cast("date")


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def ticket_states(versions: DataFrame, last_column: str = TICKET_COLUMNS[-1]) -> DataFrame:
    """One row (ten ticket columns) per ticket and distinct update time.

    Other columns after ``last_column`` are left out: in the order of states they have no say in the ones before them.
    """
    dated = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    compared = [c for c in TICKET_COLUMNS[: TICKET_COLUMNS.index(last_column) + 1] if c not in (KEY, VERSION)]
    greatest = dated.groupBy(KEY, VERSION).agg(F.max(F.struct(*compared)).alias("_s")).select(KEY, VERSION, "_s.*")
    return greatest.select(*[c for c in TICKET_COLUMNS if c in greatest.columns])


def ticket_change_log(versions: DataFrame) -> DataFrame:
    """One row per column in which a ticket's state differs from its previous one.

    NULL is a value of its own. A ticket's first state gives no row.
    """
    columns = [c for c in TICKET_COLUMNS if c not in (KEY, VERSION)]
    pairs = with_neighbour(ticket_states(versions), KEY, [VERSION], columns, _day())

    def text(name: str, column: str) -> Column:
        return render_time(name) if column in TIME_COLUMNS else F.col(name)

    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"prev_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    text(f"prev_{c}", c).alias("old_value"),
                    text(c, c).alias("new_value"),
                ),
            )
            for c in columns
        ]
    )
    found = pairs.where("prev_exists").select(
        KEY, F.col(VERSION).alias("changed_at"), F.explode(F.array_compact(changes)).alias("_c")
    )
    return found.select(KEY, "changed_at", "_c.column_name", "_c.old_value", "_c.new_value")


def _stays(versions: DataFrame, bucket: Column | None) -> DataFrame:
    """One row per stay of a ticket in a department and status, with the time at which its next stay starts."""
    place = ["owning_department", "status"]
    states = with_neighbour(ticket_states(versions, "status"), KEY, [VERSION], place, bucket)
    same = F.col("prev_exists")
    for c in place:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = states.where(~same).select(KEY, VERSION, *place)
    return with_neighbour(starts, KEY, [VERSION], [VERSION], bucket, "next", "next_")


def time_in_status(versions: DataFrame, few_rows: int = FEW_ROWS) -> DataFrame:
    """Per department and status: how many tickets stayed there, and for how long.

    Successive states with the same department and status are one stay. It ends when the ticket's next
    stay starts; a ticket's last stay has no end and no length.

    Versions are shuffled once, by ticket. Only tickets with a large share of them, and ``few_rows`` at least, are
    spread over tasks day by day.
    """
    dated = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull())
    ordinary, hot = split_hot_keys(dated, KEY, few_rows=few_rows)
    stays = _stays(ordinary.repartition(KEY), None).unionByName(_stays(hot, _day()))
    length = _micros(F.col(VERSION), F.col(f"next_{VERSION}"))
    return stays.groupBy(F.col("owning_department").alias("department"), "status").agg(
        F.count_distinct(KEY).alias("tickets"),
        F.count(length).alias("ended_stays"),
        F.count_if(length.isNull()).alias("last_stays"),
        (F.avg(length.cast("decimal(20,0)")).cast("double") / MICROS_PER_HOUR).alias("mean_hours"),
        (F.max(length) / MICROS_PER_HOUR).alias("longest_hours"),
    )


def settling_lag_backtest(versions: DataFrame, most_days: int = 90) -> DataFrame:
    """For each holding time in days: how many versions a transfer would have taken as settled, and how
    many of those tickets changed later nevertheless.

    A version counts as settled after ``lag`` days if the data reach that far and the ticket has no later
    version before then. So each version settles for every lag up to one largest one. Versions are counted by
    that largest lag first, and those few counts are then spread over the lags.
    """
    pairs = versions.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).select(KEY, VERSION).distinct()
    end = pairs.agg(F.max(VERSION)).scalar()
    steps = with_neighbour(pairs, KEY, [VERSION], [VERSION], _day(), "next", "next_")
    held = _micros(F.col(VERSION), F.coalesce(F.col(f"next_{VERSION}"), end))
    largest = F.least(F.floor(held / MICROS_PER_DAY), F.lit(most_days)).cast("int")
    counts = steps.groupBy(largest.alias("_largest")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("next_exists")).alias("_changed")
    )
    per_lag = (
        counts.select("_n", "_changed", F.explode(F.sequence(F.lit(0), F.col("_largest"))).alias("lag_days"))
        .groupBy("lag_days")
        .agg(F.sum("_n").alias("_n"), F.sum("_changed").alias("_changed"))
    )
    lags = versions.sparkSession.range(most_days + 1).select(F.col("id").cast("int").alias("lag_days"))
    staged, changed = F.coalesce("_n", F.lit(0)), F.coalesce("_changed", F.lit(0))
    return lags.join(per_lag, "lag_days", "left").select(
        "lag_days",
        staged.alias("staged_versions"),
        changed.alias("changed_later"),
        F.when(staged > 0, changed / staged).otherwise(F.lit(0.0)).alias("changed_share"),
    )
