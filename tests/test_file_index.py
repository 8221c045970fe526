"""Extracts open only the files that can hold their window."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlake.operators.windows import in_window
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.sources.file_index import file_index, files_between, read_between
from ticketlake.sources.tables import read_table
from tests.helpers import assert_same_bag


@pytest.fixture
def source(spark, odd):
    """The source as it grows in practice: one folder per month, some with names that URLs escape."""
    folder = tempfile.mkdtemp(prefix="source-")
    versions = read_table(spark, odd, "request_versions").select(*TICKET_COLUMNS)
    month = F.date_format("last_update_date", "yyyy+MM %")
    versions.withColumn("month", month).repartition("month").write.partitionBy("month").parquet(f"{folder}/versions")
    return versions, f"{folder}/versions", f"{folder}/index"


def test_one_day_extract_opens_one_file(spark, source):
    versions, path, index = source
    lo, hi = dt.datetime(2019, 3, 5), dt.datetime(2019, 3, 6)
    extract = read_between(spark, path, lo, hi, index)
    assert len(extract.inputFiles()) == 1
    assert file_index(spark, path, index).count() > 60
    assert_same_bag(extract, in_window(versions, lo, hi).collect())
    assert read_between(spark, path, dt.datetime(2031, 1, 1), dt.datetime(2031, 1, 2), index).count() == 0
    wide = (dt.datetime(2018, 12, 31), dt.datetime(2019, 2, 1))
    assert len(files_between(spark, path, *wide, index)) == 2
    assert_same_bag(read_between(spark, path, *wide, index), in_window(versions, *wide).collect())


def test_new_changed_and_removed_files(spark, source):
    versions, path, index = source
    lo, hi = dt.datetime(2019, 3, 5), dt.datetime(2019, 3, 6)
    before = files_between(spark, path, lo, hi, index)
    # rows of that day arrive late, in a file with the rows of another month
    late = versions.where("last_update_date >= '2019-03-05' and last_update_date < '2019-03-06' or last_update_date >= '2020-05-01'")
    late.coalesce(1).write.parquet(f"{path}/month=late")
    assert len(files_between(spark, path, lo, hi, index)) == len(before) + 1
    assert read_between(spark, path, lo, hi, index).count() == 2 * in_window(versions, lo, hi).count()
    # the same folder with other rows
    versions.where("last_update_date < '2015-01-01'").coalesce(1).write.mode("overwrite").parquet(f"{path}/month=late")
    assert files_between(spark, path, lo, hi, index) == before
    assert file_index(spark, path, index).groupBy("path").count().where("count > 1").count() == 0
