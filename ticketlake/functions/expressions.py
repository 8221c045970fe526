"""Predicates and scalar expressions over ticket columns.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation. Times are ``TIMESTAMP_NTZ``; differences are taken with interval
arithmetic and ``extract``, which do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.schema import COLUMN_WIDTHS

__all__ = [
    "OTHER_BUCKET",
    "REPORT_BUCKETS",
    "col_or_name",
    "days_open",
    "empty_to_null",
    "epoch_to_timestamp",
    "idiv",
    "is_active",
    "is_closed",
    "is_never_opened",
    "ntz_literal",
    "one_second",
    "padded_key",
    "parse_time",
    "render_field",
    "render_time",
    "report_bucket",
    "rounded_mean",
    "too_wide",
    "trimmed_key",
    "whole_days",
    "whole_hours",
    "whole_seconds",
]

# Intake channels reported under their own name; every other value (NULL included) is 'Other'.
REPORT_BUCKETS = ["Phone", "Spot311 Interface"]
OTHER_BUCKET = "Other"


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a, b) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", col_or_name(a), col_or_name(b))


def trimmed_key(c="unique_key") -> Column:
    """Key without the trailing blanks that fixed-width storage pads it with."""
    return F.rtrim(col_or_name(c))


def padded_key(c="unique_key", width: int = 12) -> Column:
    """Key blank-padded to the fixed key width, as fixed-width storage holds it."""
    k = col_or_name(c)
    return F.when(F.length(k) < width, F.rpad(k, width, " ")).otherwise(k)


def is_active(close="close_date") -> Column:
    """Ticket has no close time."""
    return col_or_name(close).isNull()


def is_closed(close="close_date") -> Column:
    return col_or_name(close).isNotNull()


def is_never_opened(created="created_date", updated="last_update_date", close="close_date") -> Column:
    """Active and never updated since creation; false (not NULL) when a time is missing."""
    return F.coalesce(
        (col_or_name(created) == col_or_name(updated)) & col_or_name(close).isNull(), F.lit(False)
    )


def _fields(end, start):
    iv = col_or_name(end) - col_or_name(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("long"),
        F.extract(F.lit("HOUR"), iv).cast("long"),
        F.extract(F.lit("MINUTE"), iv).cast("long"),
        F.extract(F.lit("SECOND"), iv),
    )


def whole_days(end, start) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (47 h gives 1, -36 h gives -1)."""
    return _fields(end, start)[0]


def whole_hours(end, start) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    d, h, _, _ = _fields(end, start)
    return d * 24 + h


def whole_seconds(end, start) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (the interval fields share its sign)."""
    d, h, m, s = _fields(end, start)
    return d * 86_400 + h * 3_600 + m * 60 + s.cast("long")


def days_open(created="created_date", close="close_date") -> Column:
    """Whole days a ticket stayed open; NULL while it is active."""
    return whole_days(close, created)


def rounded_mean(total, count, scale: int = 2, precision: int = 12) -> Column:
    """``total / count`` rounded once to ``scale`` places, halves away from zero; 0 when ``count`` is 0.

    Computed in exact integer arithmetic on the scaled value, so no intermediate rounding occurs
    (a decimal ``avg`` would round to four places first and then again).
    """
    factor = 10**scale
    s = col_or_name(total).cast("long")
    n = col_or_name(count).cast("long")
    units = F.signum(s).cast("long") * idiv(F.abs(s) * (2 * factor) + n, n * 2)
    value = units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    zero = F.lit(Decimal(0)).cast(f"decimal({precision},{scale})")
    return F.when(n > 0, value.cast(f"decimal({precision},{scale})")).otherwise(zero)


def report_bucket(source="source") -> Column:
    """Reporting bucket of an intake channel: exact 'Phone' or 'Spot311 Interface', else 'Other'."""
    c = col_or_name(source)
    return F.when(c.isin(*REPORT_BUCKETS), c).otherwise(F.lit(OTHER_BUCKET))


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive datetime, date or ISO text.

    Built from text, because ``lit(datetime)`` would create a session-zoned timestamp.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


def empty_to_null(c) -> Column:
    """Empty text becomes NULL, as the bulk text loader reads an empty field."""
    return F.nullif(col_or_name(c), F.lit(""))


def too_wide(name: str, c=None) -> Column:
    """True when a text value, without trailing blanks, exceeds its column width (code points)."""
    width = COLUMN_WIDTHS[name]
    return F.coalesce(F.length(F.rtrim(col_or_name(c if c is not None else name))) > width, F.lit(False))


def render_time(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and six digits only when the fraction is non-zero.

    Casting ``TIMESTAMP_NTZ`` to text drops trailing zeros of the fraction, so the fraction is
    padded back to six digits; the cast is independent of the session time zone.
    """
    text = col_or_name(c).cast("string")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def render_field(name: str, c=None) -> Column:
    """A ticket column as legacy landing text: NULL is 'None' in the first six columns, else empty."""
    from ticketlake.schema import NONE_TOKEN_COLUMNS, TIME_COLUMNS

    value = col_or_name(c if c is not None else name)
    text = render_time(value) if name in TIME_COLUMNS else value
    return F.coalesce(text, F.lit("None" if name in NONE_TOKEN_COLUMNS else ""))


_EPOCH = "1970-01-01 00:00:00"


def epoch_to_timestamp(seconds) -> Column:
    """Epoch-second double to ``TIMESTAMP_NTZ``, rounded to the nearest microsecond, zone-free."""
    micros = F.round(col_or_name(seconds) * 1_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, ntz_literal(_EPOCH))


# Time text: 'YYYY-MM-DD HH:MM:SS' with an optional '.' and one to six fraction digits.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_time(text) -> Column:
    """Parse landing time text strictly; NULL when it is not a valid time of that shape.

    The shape is checked with a pattern, the calendar (month 13, Feb 30, hour 25) by ``try_cast``
    straight to ``TIMESTAMP_NTZ``, which never passes through a time zone.
    """
    t = col_or_name(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))
