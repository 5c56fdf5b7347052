"""Vault, history and mart operators on small hand-built rows, including odd ones."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from vaultspark.functions.hashing import composite_hash_key, hash_key
from vaultspark.model import LoadContext
from vaultspark.operators import marts, vault
from vaultspark.operators.latest import latest_rows

T0 = dt.datetime(2024, 1, 1)


def ts(day: int) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def test_hash_key_matches_hashlib(spark):
    rows = spark.createDataFrame([(1,), (10001,), (None,)], "k bigint").select(hash_key("k").alias("h")).collect()
    assert rows[0].h == hashlib.sha256(b"1").hexdigest()
    assert rows[1].h == "e443169117a184f91186b401133b20be670c7c0896f9886075e5d9b81e9d076b"
    assert rows[2].h is None


def test_composite_hash_collides_without_delimiter_only(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (1, None)], "a bigint, b bigint")
    plain = [r.h for r in df.select(composite_hash_key(["a", "b"]).alias("h")).collect()]
    piped = [r.h for r in df.select(composite_hash_key(["a", "b"], "||").alias("h")).collect()]
    assert plain[0] == plain[1] and plain[2] is None
    assert piped[0] != piped[1]
    one = spark.createDataFrame([(1, 10001)], "a bigint, b bigint").select(composite_hash_key(["a", "b"]).alias("h"))
    assert one.first().h == "f4972d45b42830d180360f2a2b5e921e5f67aa18ad09e94dd1cd0c041fed1329"


def test_hub_keeps_one_null_row_and_first_time(spark):
    df = spark.createDataFrame([(1, ts(2)), (1, ts(1)), (None, ts(3))], "k bigint, extract_ts timestamp")
    rows = {r.key: r for r in vault.hub(df, "k", "key").collect()}
    assert set(rows) == {1, None}
    assert rows[1].load_timestamp == ts(1) and rows[None].hash_key is None


def test_link_measures_merge_repeated_product(spark):
    lines = spark.createDataFrame(
        [(10, 5, 1, "2.00", "2.00"), (10, 5, 2, "3.00", "6.00"), (10, 6, None, None, None)],
        "order_id bigint, product_id bigint, quantity int, unit_price string, total_price string",
    ).select("order_id", "product_id", "quantity", F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
             F.col("total_price").cast("decimal(10,2)").alias("total_price"))
    rows = {r.product_id: r for r in vault.link_measures(lines).collect()}
    assert rows[5].quantity == 3 and float(rows[5].unit_price) == 3.0 and float(rows[5].total_price) == 8.0
    assert rows[6].quantity is None and rows[6].total_price is None


def test_latest_rows_keep_ties_and_drop_null_keys(spark):
    df = spark.createDataFrame([(1, "a", ts(1)), (1, "b", ts(2)), (1, "c", ts(2)), (None, "d", ts(9))],
                               "k bigint, v string, extract_ts timestamp")
    assert sorted(r.v for r in latest_rows(df, "k").collect()) == ["b", "c"]


def test_dim_date_calendar_edge_days(spark):
    orders = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),), (None,)], "order_date date")
    rows = {r.order_date: r for r in marts.dim_date(orders).collect()}
    sun = rows[dt.date(2021, 1, 3)]
    assert (sun.day_name, sun.day_of_week, sun.week_of_year, sun.is_weekend) == ("Sunday", 1, 53, True)
    mon = rows[dt.date(2024, 12, 30)]
    assert (mon.day_name, mon.day_of_week, mon.week_of_year, mon.year, mon.month_name) == ("Monday", 2, 1, 2024, "December")
    assert rows[None].is_weekend is False and rows[None].day is None


def test_full_name_null_when_a_part_is_null(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", None, ts(1)), (2, " Bo", "Li", ts(1))],
        "customer_id bigint, first_name string, last_name string, extract_ts timestamp")
    for c in ("email", "phone", "address", "city", "state", "zip_code"):
        customers = customers.withColumn(c, F.lit(None).cast("string"))
    rows = {r.customer_id: r.full_name for r in marts.dim_customer(customers, LoadContext.new()).collect()}
    assert rows == {1: None, 2: " Bo Li"}


def test_order_without_items_is_absent_from_order_fact(spark):
    orders = spark.createDataFrame([(1, 7, dt.date(2024, 1, 1), "5.00", "PENDING", ts(1)),
                                    (2, 7, dt.date(2024, 1, 1), "6.00", "PENDING", ts(1))],
                                   "order_id bigint, customer_id bigint, order_date date, total_amount string, "
                                   "status string, extract_ts timestamp")
    pairs = spark.createDataFrame([(1, 5), (1, 5), (1, None)], "order_id bigint, product_id bigint").distinct()
    fact = marts.fact_order_summary(orders, marts.order_item_rollup(pairs), LoadContext.new()).collect()
    assert [(r.order_id, r.number_of_items, r.total_order_amount) for r in fact] == [(1, 1, 50.0)]


def test_point_in_time_uses_half_open_intervals(spark):
    lines = spark.createDataFrame([(1, 7, ts(2)), (2, 7, ts(5)), (3, 8, ts(1))],
                                  "order_id bigint, customer_id bigint, order_time timestamp")
    versions = spark.createDataFrame([(7, ts(1), ts(5), "NY", "1", "a"), (7, ts(5), None, "CA", "2", "b")],
                                     "customer_id bigint, effective_date timestamp, end_date timestamp, "
                                     "state string, zip_code string, email string")
    rows = {r.order_id: r.state for r in marts.point_in_time(lines, versions).collect()}
    assert rows == {1: "NY", 2: "CA", 3: None}


def _brute_force_versions(rows):
    """Versions and end dates computed row by row in Python."""
    by_key = {}
    for k, v, t in set(rows):
        if k is not None:
            by_key.setdefault(k, {}).setdefault(t, set()).add(v)
    out = []
    for k, times in by_key.items():
        ordered = sorted(times)
        versions = []
        for i, t in enumerate(ordered):
            prev = times[ordered[i - 1]] if i else None
            for v in times[t]:
                if not (prev is not None and len(prev) == 1 and v in prev):
                    versions.append((t, v))
        version_times = sorted({t for t, _ in versions})
        for t, v in versions:
            later = [u for u in version_times if u > t]
            out.append((k, v, t, later[0] if later else None))
    return sorted(out, key=repr)


def test_product_dimension_has_the_margin_of_the_latest_price(spark):
    rows = [(1, "lamp", "Home", 9.0, 4.5, ts(1)), (1, "lamp", "Home", 10.0, 12.5, ts(2)), (1, "lamp", "Home", 10.0, 12.5, ts(2)),
            (2, "sock", None, None, 1.0, ts(1)), (None, "lost", "Home", 1.0, 1.0, ts(3))]
    products = spark.createDataFrame(rows, "product_id long, product_name string, category string, price double, cost double, extract_ts timestamp")
    found = {r.product_id: r.profit_margin for r in marts.dim_product(products).collect()}
    assert found == {1: -2.5, 2: None}
