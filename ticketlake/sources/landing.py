"""The pipe-delimited landing text: writing extracts, parsing and quarantining lines.

Two dialects:

* **legacy** - the daily extract file: ten fields joined by ``|``, no header, no quoting or
  escaping. NULL in the first six columns is written as the text ``None``; a NULL close time or
  city is an empty field. Times are ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the fraction is
  non-zero. Reading splits on ``|``; an empty field is NULL and ``None`` stays text.
* **quoted** - a lossless export: CSV with ``|``, quotes doubled, multi-line values allowed and all
  six fraction digits kept. Only an empty string comes back as NULL.

Parsing is a set of column expressions over the lines (``split``, patterns, ``try_cast``), so it
runs in the JVM and parallelises with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.expressions import parse_time, render_field
from ticketlake.schema import COLUMN_WIDTHS, TICKET_COLUMNS, TICKET_SCHEMA, TIME_COLUMNS

SEPARATOR = "|"
TIME_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Reasons a line is set aside, in the order they are checked.
REASONS = ["empty", "field_count", "bad_time", "too_wide"]


def legacy_line(df: DataFrame) -> Column:
    """The legacy landing line of a ticket row (columns rendered, then joined by ``|``)."""
    return F.concat_ws(SEPARATOR, *[render_field(c) for c in TICKET_COLUMNS])


def legacy_lines(tickets: DataFrame) -> DataFrame:
    return tickets.select(legacy_line(tickets).alias("line"))


def write_legacy_file(tickets: DataFrame, path: str) -> None:
    """Write tickets as one landing file set at ``path`` (replacing that run's earlier file).

    A NULL creation time cannot be written in this dialect; the run fails before writing.
    """
    bad = tickets.where(F.col("created_date").isNull()).limit(1).count()
    if bad:
        raise ValueError("a ticket without created_date cannot be written to the landing file")
    legacy_lines(tickets).write.mode("overwrite").text(path)


def _fields(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def _flaws(raw: dict[str, Column], typed: dict[str, Column]) -> tuple[Column, Column]:
    """Of ten text fields and their typed values: whether a time does not parse; whether a value is too wide."""
    bad_time, wide = F.lit(False), F.lit(False)
    for c in TIME_COLUMNS:
        bad_time = bad_time | (raw[c].isNotNull() & typed[c].isNull())
    for c, w in COLUMN_WIDTHS.items():
        wide = wide | F.coalesce(F.length(F.rtrim(raw[c])) > w, F.lit(False))
    return bad_time, wide


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split and type landing lines; adds the ten ticket columns and ``reason`` (NULL when good).

    Empty field -> NULL; the text ``None`` stays text. Times are strict
    ``YYYY-MM-DD HH:MM:SS[.f{1,6}]``. A value is too wide when, without trailing blanks, it has
    more characters than its column allows.
    """
    # split once, and read each time once: the columns below look at them several times
    split = lines.withColumn("_f", _fields(F.col(line_col)))
    parts = F.col("_f")
    n = F.size(parts)
    raw = {c: F.nullif(F.get(parts, F.lit(i)), F.lit("")) for i, c in enumerate(TICKET_COLUMNS)}
    split = split.withColumns({f"_{c}": parse_time(raw[c]) for c in TIME_COLUMNS})
    typed = raw | {c: F.col(f"_{c}") for c in TIME_COLUMNS}
    bad_time, wide = _flaws(raw, typed)
    reason = (
        F.when(F.col(line_col) == "", F.lit("empty"))
        .when(n != len(TICKET_COLUMNS), F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(wide, F.lit("too_wide"))
    )
    well_formed = n == len(TICKET_COLUMNS)
    cols = [F.when(well_formed, typed[c]).alias(c) for c in TICKET_COLUMNS]
    return split.select(*lines.columns, *cols, reason.alias("reason"))


def recover_split_descriptions(bad: DataFrame) -> DataFrame:
    """Read quarantined lines whose description holds the separator, from both ends of the line.

    Adds the ten ticket columns and ``recovered``. That is true if the row meets all rules of a good
    line, has a creation and an update time, and its status does not read as a time, which would mean
    that the surplus field is at the end of the line.
    """
    parts = _fields(F.col("line"))
    n = F.size(parts)
    tail = len(TICKET_COLUMNS) - 3
    lines = bad.withColumn("_f", F.when(n > len(TICKET_COLUMNS), parts))
    f = F.col("_f")
    texts = [f[0], f[1], F.array_join(F.slice(f, 3, F.size(f) - tail - 2), SEPARATOR)]
    texts += [F.element_at(f, i - tail) for i in range(tail)]
    raw = {c: F.nullif(t, F.lit("")) for c, t in zip(TICKET_COLUMNS, texts)}
    typed = raw | {c: parse_time(raw[c]) for c in TIME_COLUMNS}
    bad_time, wide = _flaws(raw, typed)
    dated = typed["created_date"].isNotNull() & typed["last_update_date"].isNotNull()
    good = f.isNotNull() & ~bad_time & ~wide & dated & parse_time(typed["status"]).isNull()
    cols = [typed[c].alias(c) for c in TICKET_COLUMNS]
    return lines.select("*", *cols, F.coalesce(good, F.lit(False)).alias("recovered")).drop("_f")


def good_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*(keep or []), *TICKET_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def run_date_of_file(file_name: Column) -> Column:
    """The run date in a landing file name (``.../ds=YYYY-MM-DD/...``)."""
    text = F.regexp_extract(file_name, r"ds=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


# ----------------------------------------------------------------- quoted, lossless dialect

QUOTED_OPTIONS = {
    "sep": SEPARATOR,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "header": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    # an explicit record separator keeps carriage returns inside quoted values
    "lineSep": "\n",
}


def write_quoted(tickets: DataFrame, path: str) -> None:
    """Export tickets as quoted pipe-delimited text that reads back without loss (but '' -> NULL)."""
    (
        tickets.select(*TICKET_COLUMNS)
        .write.mode("overwrite")
        .options(**QUOTED_OPTIONS)
        .option("timestampNTZFormat", TIME_WRITE_FORMAT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )


def read_quoted(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted export with the fixed ten-column schema; malformed input fails the read."""
    return (
        spark.read.schema(TICKET_SCHEMA)
        .options(**QUOTED_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# ----------------------------------------------------------------- bulk text format with escapes

# Escapes of the database bulk text format: a backslash followed by one of these letters.
_SIMPLE_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
# A byte given by its octal or hexadecimal number.
_NUMBERED = r"\\(?:[0-7]{1,3}|x[0-9A-Fa-f]{1,2})"
# Parts of a value: numbered bytes, which together may spell one character; an escaped character; plain text.
_PARTS = rf"(?s)(?:{_NUMBERED})+|\\.|[^\\]+|\\$"


def _numbered_byte(escape: Column) -> Column:
    """Two hexadecimal digits of one numbered byte."""
    octal = F.conv(F.substr(escape, F.lit(2)), 8, 10).cast("int").bitwiseAND(F.lit(0xFF))
    digits = F.when(F.substr(escape, F.lit(2), F.lit(1)) == "x", F.substr(escape, F.lit(3))).otherwise(F.hex(octal))
    return F.lpad(digits, 2, "0")


def unescape_copy_text(value: Column) -> Column:
    """Decode backslash escapes of one field; bytes that are not UTF-8 become U+FFFD."""

    def decoded(part: Column) -> Column:
        in_hex = F.array_join(F.transform(F.regexp_extract_all(part, F.lit(_NUMBERED), 0), _numbered_byte), "")
        character = F.substr(part, F.lit(2), F.lit(1))
        simple = F.translate(character, "".join(_SIMPLE_ESCAPES), "".join(_SIMPLE_ESCAPES.values()))
        return (
            F.when(part.rlike(f"^{_NUMBERED}"), F.make_valid_utf8(F.unhex(in_hex).cast("string")))
            .when(part.startswith("\\") & (F.length(part) == 2), simple)
            .otherwise(part)
        )

    parts = F.regexp_extract_all(value, F.lit(_PARTS), 0)
    return F.when(value.contains("\\"), F.array_join(F.transform(parts, decoded), "")).otherwise(value)


# A field is a run of escaped characters or characters other than the delimiter and backslash.
_COPY_FIELD = r"((?:\\.|[^\\|])*)(\||$)"


def parse_copy_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read lines as the bulk text format does: ``|`` separates fields unless escaped, an empty
    field is NULL, and backslash escapes are decoded. Adds the ten columns and ``reason``
    ('field_count' or 'bad_time') for lines such a load would reject.
    """
    line = F.col(line_col)
    fields = F.regexp_extract_all(line, F.lit(_COPY_FIELD), 1)
    # the pattern also matches an empty tail at the end of the line; drop that one
    fields = F.slice(fields, 1, F.size(F.regexp_extract_all(line, F.lit(r"(?:\\.|[^\\|])*\|"), 0)) + 1)
    n = F.size(fields)
    staged = lines.select("*", fields.alias("_f"), n.alias("_n"))
    out = staged
    for i, c in enumerate(TICKET_COLUMNS):
        raw = F.when(F.col("_n") == len(TICKET_COLUMNS), F.nullif(F.col("_f")[i], F.lit("")))
        out = out.withColumn(c, unescape_copy_text(raw))
    bad_time = None
    for c in TIME_COLUMNS:
        e = F.col(c).isNotNull() & parse_time(F.col(c)).isNull()
        bad_time = e if bad_time is None else bad_time | e
    reason = F.when(F.col("_n") != len(TICKET_COLUMNS), F.lit("field_count")).when(bad_time, F.lit("bad_time"))
    out = out.withColumn("reason", reason)
    for c in TIME_COLUMNS:
        out = out.withColumn(c, parse_time(F.col(c)))
    return out.drop("_f", "_n")


# ----------------------------------------------------------------- source cursor values


def times_from_epoch(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Convert epoch-second doubles (as a source cursor returns times) to naive UTC timestamps.

    ``columns`` maps an input column of doubles to the output column name. The conversion rounds
    to the nearest microsecond and does not depend on the session time zone.
    """
    from ticketlake.functions.expressions import epoch_to_timestamp

    return df.select("*", *[epoch_to_timestamp(F.col(src)).alias(dst) for src, dst in columns.items()])
