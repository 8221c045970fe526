"""Schemas, column lists and width limits of the ticket tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "unique_key"
VERSION = "last_update_date"

# The ten ticket columns, in table order.
TICKET_COLUMNS = [
    "unique_key",
    "complaint_type",
    "complaint_description",
    "owning_department",
    "source",
    "status",
    "created_date",
    "last_update_date",
    "close_date",
    "city",
]

TEXT_COLUMNS = [
    "unique_key",
    "complaint_type",
    "complaint_description",
    "owning_department",
    "source",
    "status",
    "city",
]

TIME_COLUMNS = ["created_date", "last_update_date", "close_date"]

# Columns written as the text None when NULL in the legacy landing dialect (the first six).
NONE_TOKEN_COLUMNS = TICKET_COLUMNS[:6]

# Maximum characters per text column, counted after removing trailing blanks.
COLUMN_WIDTHS = {
    "unique_key": 12,
    "complaint_type": 15,
    "complaint_description": 255,
    "owning_department": 255,
    "source": 255,
    "status": 255,
    "city": 50,
}

# The upsert replaces only these columns of a settled ticket.
UPSERT_UPDATE_COLUMNS = ["status", "last_update_date", "close_date"]

TICKET_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampNTZType() if c in TIME_COLUMNS else T.StringType(), True)
        for c in TICKET_COLUMNS
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("backlog_ts", T.TimestampNTZType(), True),
        *TICKET_SCHEMA.fields,
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

RUN_SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("start_date", T.DateType(), True),
    ]
)

TABLE_SCHEMAS = {
    "request_versions": TICKET_SCHEMA,
    "request_current": TICKET_SCHEMA,
    "request_staging": TICKET_SCHEMA,
    "request_settled": TICKET_SCHEMA,
    "request_backlog": HISTORY_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "run_schedule": RUN_SCHEDULE_SCHEMA,
}

# Lifecycle measures shared by every metric view, in output order.
MEASURES = [
    "total_reports",
    "reports_active",
    "reports_closed",
    "reports_never_opened",
    "average_num_days_open",
]
