"""Landing files as a data source of their own: ``spark.read.format("ticket_landing").load(folder)``.

Gives typed tickets, and for a malformed line the reason, by the rules of ``landing.parse_lines``. Large files
are read in parts by several tasks, and ``spark.readStream`` takes files as they arrive. Register the format
once per session with ``register_landing_format``.

Options: ``path`` (a file, or a folder that is searched to any depth; names starting with ``_`` or ``.`` are
skipped) and ``splitBytes`` (how much of a file a task reads, 64 MB by default).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ticketlake.functions.expressions import TIME_TEXT_PATTERN
from ticketlake.schema import COLUMN_WIDTHS, TICKET_COLUMNS, TICKET_SCHEMA, TIME_COLUMNS
from ticketlake.sources.landing import SEPARATOR

SPLIT_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_start", T.LongType()),
        T.StructField("line", T.StringType()),
        *TICKET_SCHEMA.fields,
        T.StructField("reason", T.StringType()),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_start", pa.int64()), ("line", pa.string())]
    + [(c, pa.timestamp("us") if c in TIME_COLUMNS else pa.string()) for c in TICKET_COLUMNS]
    + [("reason", pa.string())]
)


@dataclass
class FilePart(InputPartition):
    """The lines of a file that begin at ``start`` or later, and before ``end`` (in bytes)."""

    path: str
    start: int
    end: int


def list_files(path: str) -> dict[str, int]:
    """Sizes of the landing files at ``path``, by name."""
    system, root = fs.FileSystem.from_uri(path)
    if system.get_file_info(root).type == fs.FileType.File:
        found = [system.get_file_info(root)]
    else:
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
    hidden = lambda name: any(part[:1] in ("_", ".") for part in posixpath.relpath(name, root).split("/") if name != root)
    return {f.path: f.size for f in sorted(found, key=lambda f: f.path) if f.type == fs.FileType.File and not hidden(f.path)}


def file_parts(files: dict[str, int], split_bytes: int) -> list[FilePart]:
    return [
        FilePart(path, start, min(start + split_bytes, size))
        for path, size in files.items()
        for start in range(0, size, split_bytes)
    ]


def line_blocks(source: pa.NativeFile, start: int, end: int, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """Whole lines that begin between two places of a file, in blocks with the place of their first byte.

    Memory is bounded by the block and the longest line.
    """
    at, kept, skipping = start, b"", start > 0
    if skipping:
        at = start - 1  # a line that begins right at the start follows a line break
    source.seek(at)
    while at < end:
        data = source.read(block_bytes)
        last = not data
        kept += data
        if skipping:
            cut = kept.find(b"\n") + 1
            if not cut:
                if last:
                    return
                at, kept = at + len(kept), b""
                continue
            at, kept, skipping = at + cut, kept[cut:], False
            if at >= end:
                return
        # the last line that begins before the end is needed to its own end
        cut = kept.find(b"\n", end - at - 1) + 1 if len(kept) >= end - at else 0
        if not cut:
            cut = len(kept) if last else kept.rfind(b"\n") + 1
        if cut:
            yield at, kept[:cut]
            at, kept = at + cut, kept[cut:]
        if last:
            return


def parse_times(texts: pa.Array) -> pa.Array:
    """Strict landing times; null for what is none, such as 30 February."""
    shaped = pc.fill_null(pc.match_substring_regex(texts, TIME_TEXT_PATTERN), False)
    texts = pc.if_else(shaped, texts, "1970-01-01 00:00:00")
    number = lambda start, stop: pc.cast(pc.utf8_slice_codeunits(texts, start, stop), pa.int64()).to_numpy(zero_copy_only=False)
    year, month, day, hour, minute, second = (number(i, i + n) for i, n in ((0, 4), (5, 2), (8, 2), (11, 2), (14, 2), (17, 2)))
    micros = pc.cast(pc.utf8_rpad(pc.utf8_slice_codeunits(texts, 20, 26), 6, "0"), pa.int64()).to_numpy(zero_copy_only=False)
    months = ((year - 1970) * 12 + month - 1).astype("datetime64[M]")
    days = months.astype("datetime64[D]") + (day - 1)
    valid = (month >= 1) & (month <= 12) & (day >= 1) & (days.astype("datetime64[M]") == months)
    valid &= (hour < 24) & (minute < 60) & (second < 60)
    times = days.astype("datetime64[us]") + (((hour * 60 + minute) * 60 + second) * 1_000_000 + micros)
    return pa.array(times, pa.timestamp("us"), mask=~(valid & shaped.to_numpy(zero_copy_only=False)))


def typed_lines(file_name: str, starts: np.ndarray, lines: pa.Array) -> pa.RecordBatch:
    """Tickets and reasons of landing lines."""
    fields = pc.split_pattern(lines, SEPARATOR)
    complete = pc.equal(pc.list_value_length(fields), len(TICKET_COLUMNS))
    values = fields.filter(complete).flatten()
    # rows with another number of fields get nulls
    row = pa.array(np.cumsum(complete.to_numpy(zero_copy_only=False)) - 1, mask=~complete.to_numpy(zero_copy_only=False))
    columns, bad_time, wide = [], pa.scalar(False), pa.scalar(False)
    for i, name in enumerate(TICKET_COLUMNS):
        text = values.take(pa.array(np.arange(i, len(values), len(TICKET_COLUMNS)))).take(row)
        text = pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)
        if name in TIME_COLUMNS:
            time = parse_times(text)
            bad_time = pc.or_(bad_time, pc.and_(pc.is_valid(text), pc.is_null(time)))
            columns.append(time)
        else:
            too_long = pc.greater(pc.utf8_length(pc.utf8_rtrim(text, " ")), COLUMN_WIDTHS[name])
            wide = pc.or_(wide, pc.fill_null(too_long, False))
            columns.append(text)
    checks = pa.StructArray.from_arrays([pc.equal(lines, ""), pc.invert(complete), bad_time, wide], names=["a", "b", "c", "d"])
    reason = pc.case_when(checks, "empty", "field_count", "bad_time", "too_wide")
    names = pa.repeat(pa.scalar(file_name), len(lines))
    return pa.RecordBatch.from_arrays([names, pa.array(starts, pa.int64()), lines, *columns, reason], schema=_ARROW_SCHEMA)


def read_part(location: str, part: FilePart) -> Iterator[pa.RecordBatch]:
    system, _ = fs.FileSystem.from_uri(location)
    with system.open_input_file(part.path) as source:
        for at, block in line_blocks(source, part.start, part.end):
            breaks = np.flatnonzero(np.frombuffer(block, dtype=np.uint8) == ord("\n")) + 1
            lines = block.decode("utf-8", "replace").split("\n")
            if block.endswith(b"\n"):
                lines.pop()
            starts = at + np.concatenate([[0], breaks])[: len(lines)]
            yield typed_lines(part.path, starts, pa.array(lines, pa.string()))


class _LandingReader(DataSourceReader):
    def __init__(self, location: str, split_bytes: int):
        self.location, self.split_bytes = location, split_bytes

    def partitions(self) -> list[FilePart]:
        # a reader without parts would be asked to read None
        return file_parts(list_files(self.location), self.split_bytes) or [FilePart("", 0, 0)]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        return read_part(self.location, partition) if partition.path else iter(())


class _LandingStreamReader(DataSourceStreamReader):
    """An offset names all files taken so far, with their sizes, so that one that arrives late, or with an old
    time, is never passed over. That suits some files a day; for very many, use ``streaming.jobs``.
    Files must arrive whole (written elsewhere and moved in)."""

    def __init__(self, location: str, split_bytes: int):
        self.location, self.split_bytes = location, split_bytes
        self.taken: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        # a file that has been removed since it was taken stays in the offset
        self.taken = dict(sorted((list_files(self.location) | self.taken).items()))
        return {"files": self.taken}

    def partitions(self, start: dict, end: dict) -> list[FilePart]:
        self.taken = end["files"] | self.taken
        return file_parts({p: size for p, size in end["files"].items() if p not in start["files"]}, self.split_bytes)

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        return read_part(self.location, partition)


class LandingFormat(DataSource):
    @classmethod
    def name(cls) -> str:
        return "ticket_landing"

    def schema(self) -> T.StructType:
        return LANDING_SCHEMA

    def _settings(self) -> tuple[str, int]:
        if "path" not in self.options:
            raise ValueError("name the landing folder: .load(folder)")
        return self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES))

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _LandingReader(*self._settings())

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _LandingStreamReader(*self._settings())


def register_landing_format(spark: SparkSession) -> None:
    spark.dataSource.register(LandingFormat)
