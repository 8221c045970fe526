"""Landing files as a data source: same rows as the line parser, whatever the parts, in batch and stream."""

import tempfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.sources import landing
from ticketlake.sources.landing_format import line_blocks, register_landing_format

GOOD = "19-00000001|POTHOLE|Hole|Public Works|Phone|New|2019-07-01 06:37:46|2019-07-01 06:37:46.5||MERIDIAN"
# Made-up landing lines for the test, most of them deliberately malformed.
TEXTS = [
    GOOD,
    "",
    GOOD + "|extra",
    "too|few",
    *[GOOD.replace("2019-07-01 06:37:46|", f"{t}|", 1) for t in (
        "2019-13-01 06:37:46", "2019-02-30 06:37:46", "2020-02-29 23:59:59.000001", "2019-07-01 24:00:00", "2019-07-01 06:37:60",
        "2019-00-01 06:37:46", "2019-07-00 06:37:46", "2019-07-01T06:37:46", "1600-02-29 00:00:00.12", "2019-07-01 06:37:46.1234567",
    )],
    GOOD.replace("POTHOLE", "A" * 16),
    GOOD.replace("POTHOLE", "Ñ" * 15 + "   "),
    "None|None|None|None|None|None|2019-07-01 06:37:46|2019-07-01 06:37:46|2019-07-02 00:00:00|",
    "|||||||||",
]


def _folder(texts=TEXTS) -> Path:
    folder = Path(tempfile.mkdtemp(prefix="landing-"))
    (folder / "ds=2019-07-02").mkdir()
    (folder / "ds=2019-07-02" / "extract-000.txt").write_text("\n".join(texts) + "\n")
    (folder / "_SUCCESS").write_text("")
    return folder


@pytest.mark.parametrize("split_bytes", [7, 150, 1 << 20])
def test_same_rows_as_the_line_parser(spark, split_bytes):
    register_landing_format(spark)
    rows = spark.read.format("ticket_landing").option("splitBytes", split_bytes).load(str(_folder()))
    lines = spark.createDataFrame([(t,) for t in TEXTS], "line string")
    columns = ["line", *[F.col(c).cast("string") for c in TICKET_COLUMNS], "reason"]
    assert bag(rows.select(*columns).collect()) == bag(landing.parse_lines(lines).select(*columns).collect())
    data = ("\n".join(TEXTS) + "\n").encode()
    for r in rows.select("line", "line_start").collect():
        assert data[r["line_start"] :].startswith(r["line"].encode() + b"\n")


def test_every_line_is_in_one_part():
    for data in (b"", b"\n", b"a\n\nbcd\nlast", b"one long line without an end", b"\n\n\nab\n", b"ab\ncd\n"):
        for size in range(1, 9):
            for block in (1, 3, 100):
                found = b""
                for start in range(0, len(data), size):
                    end = min(start + size, len(data))
                    for at, some in line_blocks(pa.BufferReader(data), start, end, block):
                        assert data[at : at + len(some)] == some and start <= at < end
                        found += some
                assert found == data, (data, size, block)


def test_empty_folder(spark):
    register_landing_format(spark)
    assert spark.read.format("ticket_landing").load(tempfile.mkdtemp(prefix="landing-")).count() == 0


def test_stream_takes_each_file_once(spark):
    register_landing_format(spark)
    folder, out = _folder(), tempfile.mkdtemp(prefix="landing-")

    def run() -> int:
        stream = spark.readStream.format("ticket_landing").option("splitBytes", 300).load(str(folder))
        query = stream.writeStream.option("checkpointLocation", f"{out}/log").trigger(availableNow=True).start(f"{out}/rows")
        query.awaitTermination()
        return spark.read.parquet(f"{out}/rows").count()

    assert run() == len(TEXTS)
    assert run() == len(TEXTS)
    late = folder / "ds=2019-07-01"  # sorts before the file that has been read
    late.mkdir()
    (late / "extract-000.txt").write_text(GOOD)
    assert run() == len(TEXTS) + 1
