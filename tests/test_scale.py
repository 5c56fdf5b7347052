"""Steps whose cost must not outgrow their input: what they write, shuffle, broadcast and repeat."""

import os

from pyspark.sql import functions as F

from vaultspark.functions.hashing import hash_key
from vaultspark.operators import quality, vault
from vaultspark.plans.warehouse import vault_snapshot_tables
from vaultspark.session import new_run_dir
from vaultspark.sources import feeds, layout


def _bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_hash_map_tells_pairs_that_share_a_hash(spark):
    pairs = spark.createDataFrame([(1, 23), (12, 3), (1, 24), (None, 5), (None, 5)], "a long, b long")
    link = vault.link(pairs.withColumn("extract_ts", F.lit(None).cast("timestamp")), ("a", "b"), "||")
    mapped = vault.hash_map(link, ("a", "b"))
    assert {(r.key_1, r.key_2): r.old_hash_shared for r in mapped.collect()} == {
        (1, 23): True, (12, 3): True, (1, 24): False, (None, 5): False}
    assert mapped.where("old_hash_key is null").count() == 1
    # Hashes themselves are not moved between tasks.
    assert "Window" not in mapped._jdf.queryExecution().executedPlan().toString()


def test_hashes_are_compared_only_where_their_codes_repeat(spark):
    hub = spark.range(100).select(hash_key("id").alias("hash_key"), "id")
    found = quality.hash_consistency({"hub": (hub, ("id",))})
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
    assert tuple(found.first()) == ("hub", 0, 0)


def test_csv_files_stay_small_enough_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_CSV_FILE", 10)
    rows, folder = spark.range(0, 95, 1, 1), new_run_dir(spark, "csv")
    layout.write_csv(rows, folder)
    assert len([name for name in os.listdir(folder) if name.endswith(".csv")]) == 10
    assert layout.read_csv(spark, folder, rows.schema).count() == 95


def test_rows_dealt_by_load_date_get_their_hashes_afterwards(spark, sf001):
    sources = feeds.all_feeds(spark, sf001)
    for name, table in vault_snapshot_tables(sources.__getitem__, by_load_date=True).items():
        above, below = table._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
        assert "sha2" in above and "sha2" not in below, name
