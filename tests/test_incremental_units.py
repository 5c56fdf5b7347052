"""Incremental and streaming loads: batch invariance, late files, restarts and idempotence."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.functions.hashing import hash_key
from vaultspark.streaming import jobs


def _order_feed_dir(spark) -> str:
    """A tiny landed order feed whose second file lands after a newer extract (a late file)."""
    t = dt.datetime
    rows = [
        # order, customer, status, file, extract, landed
        (1, 7, "PENDING", "o/f1", t(2024, 1, 1), t(2024, 1, 1, 2)),
        (2, 8, "PENDING", "o/f1", t(2024, 1, 1), t(2024, 1, 1, 2)),
        (1, 7, "COMPLETED", "o/f2", t(2024, 1, 2), t(2024, 1, 9)),   # lands late
        (1, 7, "COMPLETED", "o/f3", t(2024, 1, 3), t(2024, 1, 3, 2)),
        (2, 8, "PENDING", "o/f3", t(2024, 1, 3), t(2024, 1, 3, 2)),
        (2, 8, "PENDING", "o/f3", t(2024, 1, 3), t(2024, 1, 3, 2)),   # exact repeat
        (1, 7, "PENDING", "o/f4", t(2024, 1, 4), t(2024, 1, 4, 2)),   # back to an earlier value
        (None, 9, "PENDING", "o/f4", t(2024, 1, 4), t(2024, 1, 4, 2)),
    ]
    df = spark.createDataFrame(
        [(o, c, dt.date(2024, 1, 1), None, s, dt.date(2024, 1, 1), f, e, lnd) for o, c, s, f, e, lnd in rows],
        retail.ORDER_SCHEMA)
    folder = tempfile.mkdtemp(prefix="feeds-")
    df.coalesce(1).write.parquet(os.path.join(folder, "order_feed.parquet"))
    for spec in retail.SOURCES:
        if spec.feed != "order_feed":
            spark.createDataFrame([], spec.schema).write.parquet(os.path.join(folder, f"{spec.feed}.parquet"))
    spark.createDataFrame([("o/f1", "orders", t(2024, 1, 1), 2, t(2024, 1, 1, 1))], retail.LOAD_MANIFEST_SCHEMA) \
        .write.parquet(os.path.join(folder, "load_manifest.parquet"))
    return folder


def test_streams_survive_restarts_and_match_batch_results(spark):
    data_dir = _order_feed_dir(spark)
    feed = spark.read.parquet(os.path.join(data_dir, "order_feed.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/obs", f"{root}/ckpt"
    hub_sink, hub_ckpt = f"{root}/hub", f"{root}/hub_ckpt"
    # Files land in landing order: f1, f3, f4 first, the late f2 afterwards; restart after each drop.
    for files in (["o/f1", "o/f3"], ["o/f4"], ["o/f2"]):
        feed.where(F.col("source_file").isin(files)).write.mode("append").parquet(landing)
        jobs.run_available(jobs.observation_stream(spark, landing, retail.ORDER_SCHEMA, "order_id", ("status",),
                                                   sink, ckpt, max_files_per_trigger=1))
        jobs.run_available(jobs.hub_stream(spark, landing, retail.ORDER_SCHEMA, "order_id", "order_key",
                                           hub_sink, hub_ckpt, max_files_per_trigger=1))
    # A restart with nothing new changes nothing.
    jobs.run_available(jobs.hub_stream(spark, landing, retail.ORDER_SCHEMA, "order_id", "order_key",
                                       hub_sink, hub_ckpt))
    got = jobs.status_history(spark.read.parquet(sink))
    rows = sorted((r.order_id, r.valid_from.day, r.status, r.valid_to.day if r.valid_to else None)
                  for r in got.collect())
    assert rows == [(1, 1, "PENDING", 2), (1, 2, "COMPLETED", 4), (1, 4, "PENDING", None), (2, 1, "PENDING", None)]
    hub = sorted((r.order_key, r.first_landed) for r in jobs.hub_keys(spark, hub_sink, "order_key").collect())
    assert hub == [(1, dt.datetime(2024, 1, 1, 2)), (2, dt.datetime(2024, 1, 1, 2))]
