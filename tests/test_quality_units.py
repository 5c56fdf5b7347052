"""Quality checks on injected defects, sketches and ranking against brute force."""

import datetime as dt
import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from vaultspark.operators import quality, sketches
from vaultspark.operators.ranking import dense_rank_desc, row_index


def test_duplicate_groups_count_tuples_not_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)],
                               "k bigint, e string")
    assert quality.duplicate_groups(df, ("k", "e")).first().duplicate_groups == 2


def test_foreign_keys_null_and_unknown_are_invalid(spark):
    child = spark.createDataFrame([(1,), (1,), (None,), (99,)], "customer_id bigint")
    parent = spark.createDataFrame([(1,), (None,)], "customer_id bigint")
    r = quality.foreign_key_check("c", child, "customer_id", parent, "customer_id").first()
    assert (r.total_rows, r.valid_rows, r.orphan_rows, r.passed) == (4, 2, 2, False)


def test_empty_inputs_give_zero_counts_and_null_sums(spark):
    empty = spark.createDataFrame([], "k bigint, v string")
    assert quality.volume({"t": empty}).collect()[0].row_count == 0
    assert quality.null_cells({"t": empty}).first().null_cells == 0
    r = quality.key_nulls({"t": empty}, {"t": ("k",)}).first()
    assert (r.total_rows, r.null_count) == (0, 0)


def test_reconcile_statuses(spark):
    manifest = spark.createDataFrame(
        [("a", "orders", dt.datetime(2024, 1, 1), 2, dt.datetime(2024, 1, 1)),
         ("a", "orders", dt.datetime(2024, 1, 1), 3, dt.datetime(2024, 1, 2)),
         ("b", "orders", dt.datetime(2024, 1, 1), 1, dt.datetime(2024, 1, 1)),
         ("c", "orders", dt.datetime(2024, 1, 1), 5, dt.datetime(2024, 1, 1))],
        "file_name string, entity string, extract_ts timestamp, expected_rows bigint, announced_ts timestamp")
    delivered = spark.createDataFrame([("a", "orders", 3), ("b", "orders", 2), ("d", "customers", 4)],
                                      "file_name string, entity string, delivered_rows bigint")
    got = {r.file_name: r.status for r in quality.reconcile_counts(manifest, delivered).collect()}
    assert got == {"a": "match", "b": "count_mismatch", "c": "missing", "d": "unannounced"}


def test_hash_collisions_find_both_pairs(spark):
    pairs = spark.createDataFrame([(1, 23), (12, 3), (4, 5), (1, 23)], "a bigint, b bigint")
    got = sorted((r.key_1, r.key_2) for r in quality.hash_collisions("l", pairs, ("a", "b")).collect())
    assert got == [(1, 23), (12, 3)]


def test_late_arrivals_match_brute_force(spark):
    rnd = random.Random(7)
    files = []
    for i in range(60):
        extract = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        landed = extract + dt.timedelta(hours=rnd.choice([1, 2, 30, 100, 300]))
        files.append((rnd.choice(["orders", "customers"]), f"f{i}", extract, landed, rnd.randint(1, 9)))
    expected = {}
    for e, f, x, l, _ in files:
        n = sum(1 for e2, _, x2, l2, _ in files if e2 == e and x2 > x and l2 < l)
        if n:
            expected[f] = n
    df = spark.createDataFrame(files, "entity string, source_file string, extract_ts timestamp, "
                                      "landed_ts timestamp, rows bigint")
    got = {r.source_file: r.overtaken_by for r in quality.late_arrivals(df).collect()}
    assert got == expected


def test_heavy_hitters_match_exact_counts(spark):
    rnd = random.Random(3)
    values = [1001] * 400 + [7] * 30 + [8] * 9 + [None] * 50 + [rnd.randint(10, 5000) for _ in range(2500)]
    df = spark.createDataFrame([(v,) for v in values], "p bigint").repartition(5)
    counts = Counter(v for v in values if v is not None)
    expected = {k: c for k, c in counts.items() if c >= 0.01 * len(values)}
    got = {r.p: r.n for r in sketches.heavy_hitters(df, "p", 0.01, "n").collect()}
    assert got == expected


def test_quantiles_within_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    for r in sketches.approx_quantiles(df, "x", (0.25, 0.5, 0.99), "v").collect():
        lo, hi = (r.p - 0.01) * len(values), (r.p + 0.01) * len(values)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.v]
        assert ranks and ranks[0] <= hi and ranks[-1] >= lo


def test_dense_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([None, 5, 7, 7, 9, 100, 3])) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(6)
    distinct = sorted({v for _, v in rows if v is not None}, reverse=True)
    expected = {i: (distinct.index(v) + 1 if v is not None else len(distinct) + 1) for i, v in rows}
    got = {r.id: r.rank for r in dense_rank_desc(df, "v", "rank").collect()}
    assert got == expected


def test_row_index_is_a_permutation_in_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("x")).repartition(9)
    got = sorted((r["pos"], r["x"]) for r in row_index(df, [F.col("x")], "pos").collect())
    assert got == [(i + 1, i) for i in range(500)]


def test_vault_integrity_finds_repeated_keys_and_rows_without_a_hub(spark):
    def rows(values, schema):
        return spark.createDataFrame(values, schema)

    def digest(key):
        return hashlib.sha256(str(key).encode()).hexdigest()

    hubs = {"hub_a": rows([(digest(1),), (digest(1),), (None,)], "hash_key string"), "hub_b": rows([(digest(7),)], "hash_key string")}
    link = rows([("x", 1, 7), ("x", 1, 8), ("y", None, 7), (None, 1, 7)], "hash_key string, a long, b long")
    day = dt.datetime(2024, 1, 1)
    sat = rows([(digest(7), day), (digest(7), day), (digest(9), day), (None, day)], "hash_key string, load_timestamp timestamp")
    found = quality.vault_integrity(hubs, {"link": (link, ("a", "b"), ("hub_a", "hub_b"))}, {"sat": (sat, "hub_b")}).collect()
    assert sorted(map(tuple, found)) == [("hub_a", 1, 0), ("hub_b", 0, 0), ("link", 1, 2), ("sat", 1, 2)]


def test_hash_consistency_finds_wrong_and_shared_hashes(spark):
    right = hashlib.sha256(b"123").hexdigest()
    link = spark.createDataFrame([(right, 1, 23), (right, 12, 3), ("wrong", 4, 5), (None, 6, None), (None, 6, 7)], "hash_key string, a long, b long")
    assert tuple(quality.hash_consistency({"link": (link, ("a", "b"))}).first()) == ("link", 2, 1)
