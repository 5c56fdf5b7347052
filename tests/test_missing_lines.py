"""Orders without lines: the same report however the streams are cut and restarted."""

import datetime as dt
import shutil

import pytest

from vaultspark.session import new_run_dir
from vaultspark.streaming.jobs import landing_stream, run_available
from vaultspark.streaming.missing_lines import missing_lines_stream

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "order_id long, landed_ts timestamp"
# (order, day of landing); order 5 is sent again long after it was reported, and the last row of the orders has no id.
ORDERS = [(1, 0), (2, 0), (3, 31), (4, 40), (5, 41), (6, 60), (5, 80), (7, 85), (5, 150), (None, 151)]
# On time to the last moment: 1 (after) and 4 (before). Too early: 3. Too late: 2 and 6.
LINES = [(3, 0), (4, 10), (1, 30), (2, 31), (6, 91), (8, 120), (7, 130), (9, 151)]


def rows(spark, table):
    return spark.createDataFrame([(i, START + dt.timedelta(days=day)) for i, day in table], SCHEMA)


# The last cut has runs in which one stream delivers nothing; reports then wait for a run in which both do.
@pytest.mark.parametrize("cuts", [((10, 8),), ((3, 1), (9, 5), (10, 8)), ((8, 0), (8, 7), (10, 8))])
def test_each_order_without_lines_is_reported_once(spark, cuts):
    root, done = new_run_dir(spark, "missing-lines-test"), (0, 0)
    for cut in cuts:
        for name, table, a, b in zip(("orders", "lines"), (ORDERS, LINES), done, cut, strict=True):
            rows(spark, table[a:b]).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        done = cut
        streams = [landing_stream(spark, f"{root}/{name}", spark.createDataFrame([], SCHEMA).schema) for name in ("orders", "lines")]
        run_available(missing_lines_stream(*streams, f"{root}/report", f"{root}/checkpoint"))
    found = spark.read.parquet(f"{root}/report").collect()
    # Order 7 is certain on day 116; both streams end on day 151.
    assert sorted((r.order_id, (r.first_landed_ts.date() - START.date()).days) for r in found) == [(2, 0), (3, 31), (5, 41), (6, 60), (7, 85)]


def run(spark, root, checkpoint="checkpoint"):
    streams = [landing_stream(spark, f"{root}/{name}", spark.createDataFrame([], SCHEMA).schema) for name in ("orders", "lines")]
    run_available(missing_lines_stream(*streams, f"{root}/report", f"{root}/{checkpoint}"))
    return sorted(r.order_id for r in spark.read.parquet(f"{root}/report").collect())


def test_reports_come_once_though_one_stream_is_silent_and_a_batch_is_repeated(spark):
    root = new_run_dir(spark, "missing-lines-test")
    rows(spark, ORDERS).coalesce(1).write.parquet(f"{root}/orders")
    rows(spark, LINES[:2]).coalesce(1).write.parquet(f"{root}/lines")
    assert run(spark, root) == []
    # Only lines arrive after the restart; with them, both streams are far enough.
    rows(spark, LINES[2:]).coalesce(1).write.mode("append").parquet(f"{root}/lines")
    assert run(spark, root) == [2, 3, 5, 6, 7]
    # As after a failure between the last batch's writes and its commit.
    shutil.copytree(f"{root}/checkpoint", f"{root}/again", ignore=lambda folder, names: {"1", ".1.crc"} if folder.endswith("commits") else set())
    shutil.copytree(f"{root}/checkpoint-landed", f"{root}/again-landed")
    assert run(spark, root, "again") == [2, 3, 5, 6, 7]
