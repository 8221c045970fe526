"""Landing text: rendering, strict parsing, quarantine reasons, quoted export and escapes."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ticketlake.schema import TICKET_SCHEMA
from ticketlake.sources import landing as L

GOOD = "19-00000001|POTHOLE|Hole|Public Works|Phone|New|2019-07-01 06:37:46|2019-07-01 06:37:46.5||MERIDIAN"


def _lines(spark, texts):
    rows = [("landing/ds=2019-07-02/extract-000.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_each_time_is_read_once(spark):
    """The checks of a line and its typed columns share one look at the text of each of its three times."""
    lines = spark.range(1).select(F.concat(F.lit(GOOD), F.col("id").cast("string")).alias("line"))
    plan = L.parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 3


def test_parse_reasons_and_values(spark):
    # Made-up landing lines for the test, most of them deliberately malformed.
    texts = [
        GOOD,
        "",
        GOOD + "|extra",
        "19-00000002|POTHOLE|Hole",
        GOOD.replace("2019-07-01 06:37:46|", "2019-13-01 06:37:46|", 1),
        GOOD.replace("2019-07-01 06:37:46|", "2019-02-30 06:37:46|", 1),
        GOOD.replace("06:37:46.5", "06:37:46.1234567"),
        GOOD.replace("POTHOLE", "A" * 16),
        GOOD.replace("POTHOLE", "A" * 15 + "   "),
        "None|None|None|None|None|None|2019-07-01 06:37:46|2019-07-01 06:37:46|2019-07-02 00:00:00|",
    ]
    parsed = {r["line_number"]: r for r in L.parse_lines(_lines(spark, texts)).collect()}
    assert parsed[1]["reason"] is None
    assert parsed[1]["last_update_date"] == dt.datetime(2019, 7, 1, 6, 37, 46, 500000)
    assert parsed[1]["close_date"] is None
    assert [parsed[i]["reason"] for i in range(2, 9)] == [
        "empty", "field_count", "field_count", "bad_time", "bad_time", "bad_time", "too_wide"
    ]
    assert parsed[9]["reason"] is None
    assert parsed[10]["reason"] is None
    assert parsed[10]["unique_key"] == "None" and parsed[10]["city"] is None


def test_legacy_line_rendering(spark):
    # Made-up ticket rows for the test.
    rows = [
        (None, "T", "", "D", "S", "New", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1, 0, 0, 0, 120000), None, None),
        ("K", "T", "x", "D", "S", "New", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2), dt.datetime(2019, 1, 3), "C"),
    ]
    df = spark.createDataFrame(rows, TICKET_SCHEMA)
    lines = [r["line"] for r in L.legacy_lines(df).collect()]
    assert lines[0] == "None|T||D|S|New|2019-01-01 00:00:00|2019-01-01 00:00:00.120000||"
    assert lines[1] == "K|T|x|D|S|New|2019-01-01 00:00:00|2019-01-02 00:00:00|2019-01-03 00:00:00|C"


def test_quoted_export_reads_back_without_loss(spark):
    # Made-up ticket rows with awkward text for the test.
    rows = [
        ("K1  ", 'say "hi"', "a|b\nc\\d", "  edge  ", "Señal ñ ü 日本", "", dt.datetime(2019, 1, 1, 0, 0, 0, 1),
         dt.datetime(2019, 1, 2), None, None),
        ("K2", None, "line\r\nbreak\rend\n", " x\t", "y ", "z", dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2, 3, 4, 5, 678901),
         dt.datetime(2019, 1, 3), "C"),
    ]
    df = spark.createDataFrame(rows, TICKET_SCHEMA)
    path = tempfile.mkdtemp(prefix="quoted-") + "/out"
    L.write_quoted(df, path)
    back = {r["unique_key"]: r for r in L.read_quoted(spark, path).collect()}
    want = {r[0]: r for r in rows}
    for k, r in back.items():
        expected = tuple(None if v == "" else v for v in want[k])
        assert tuple(r) == expected


def test_copy_text_escapes(spark):
    # Made-up landing lines with backslash escapes for the test.
    texts = [
        r"K1|T|a\|b|c\\d|e\nf|\101\x42|2019-07-01 06:37:46|2019-07-01 06:37:46||\t",
        r"K2|T|only|three",
    ]
    out = {r["line_number"]: r for r in L.parse_copy_text(_lines(spark, texts)).collect()}
    first = out[1]
    assert first["reason"] is None
    assert first["complaint_description"] == "a|b"
    assert first["owning_department"] == "c\\d"
    assert first["source"] == "e\nf"
    assert first["status"] == "AB"
    assert first["city"] == "\t"
    assert out[2]["reason"] == "field_count"


def test_run_date_of_file(spark):
    df = spark.createDataFrame([("landing/ds=2019-07-02/extract-000.txt",)], "f string")
    assert df.select(L.run_date_of_file(F.col("f"))).first()[0] == dt.date(2019, 7, 2)


def test_escaped_bytes_spell_characters(spark):
    # made-up fields with bytes given as octal and hexadecimal numbers, the last not UTF-8
    fields = {
        r"Se\303\261al \xc3\xb1 \101\n\|\\": "Señal ñ A\n|\\",
        r"\x4\q\\n" + "\\": "\x04q\\n\\",
        "\\\nplain": "\nplain",
        r"a\377b": "a�b",
        "no escapes": "no escapes",
        "": "",
    }
    rows = spark.createDataFrame([(f,) for f in fields], "f string")
    assert {r[0]: r[1] for r in rows.select("f", L.unescape_copy_text(F.col("f"))).collect()} == fields
    assert spark.sql("select cast(null as string) as f").select(L.unescape_copy_text(F.col("f"))).first()[0] is None
