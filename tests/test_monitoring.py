"""Value drift, load checks and price changes on small rows."""

import datetime as dt
from decimal import Decimal

from vaultspark.operators import drift, load_checks, prices
from vaultspark.session import new_run_dir
from vaultspark.sources.store import TableStore


def month(n: int) -> dt.datetime:
    return dt.datetime(2024, n, 3, 5, tzinfo=dt.timezone.utc)


def test_drift_is_the_largest_difference_of_shares(spark):
    store = TableStore(spark, new_run_dir(spark, "drift-test"))
    ids = spark.range(50_000).selectExpr("cast(id as int) as v")
    # The second month is shifted by a fifth of its range, the third is empty, the fourth lies apart from all before.
    for n, value in ((1, "v"), (2, "v + 10000"), (3, "cast(null as int)"), (4, "v + 100000")):
        rows = ids.selectExpr(f"{value} as v", f"timestamp'2024-0{n}-15 12:00:00' as extract_ts")
        for half in ("v % 2 = 0 or v is null", "v % 2 = 1"):
            drift.add_summaries(store, drift.value_summaries("t", rows.where(half), ("v",)))
    found = drift.value_drift(store.read(drift.SUMMARIES)).orderBy("load_month").collect()
    assert [(r.load_month.month, r.value_count, r.moved) for r in found] == [(1, 50_000, False), (2, 50_000, True), (4, 50_000, True)]
    assert found[0].drift is None and abs(found[1].drift - 0.2) <= 0.02 and found[2].drift == 1


def test_an_alert_needs_more_than_twice_the_usual_share(spark):
    rows = spark.createDataFrame(
        [(month(1), i if i else None) for i in range(10)] + [(month(2), i if i > 1 else None) for i in range(10)]
        + [(month(3), i if i > 3 else None) for i in range(10)], "extract_ts timestamp, k int")
    found = load_checks.with_alerts(load_checks.load_failures("t", rows, ("k",), {})).where("check_name = 'null_keys'")
    # Shares are 0.1, 0.2 (just twice the usual one) and 0.4 (0.15 before).
    assert [r.alert for r in found.orderBy("load_date").collect()] == [False, False, True]


def test_a_parent_loaded_later_is_unknown(spark):
    child = spark.createDataFrame([(month(1), 1), (month(2), 1), (month(2), None), (month(2), 9)], "extract_ts timestamp, p int")
    parent = spark.createDataFrame([(month(2), 1), (month(3), 1), (month(1), None)], "extract_ts timestamp, p int")
    found = load_checks.load_failures("t", child, ("p",), {"p": load_checks.first_seen(parent, "p")})
    assert sorted((r.load_date.month, r.rows_failed) for r in found.where("check_name = 'unknown_parents'").collect()) == [(1, 1), (2, 1)]


def test_a_price_sent_again_is_no_change(spark):
    sent = [(1, month(1), "5"), (1, month(2), "5"), (1, month(3), None), (1, month(4), "7"), (1, month(4), "6"), (None, month(4), "8")]
    products = spark.createDataFrame([(p, t, v and Decimal(v)) for p, t, v in sent], "product_id long, extract_ts timestamp, price decimal(10,2)")
    sales = spark.createDataFrame(
        [(1, dt.date(2024, 4, d), 1, Decimal(2)) for d in (2, 3)] + [(1, dt.date(2024, 3, 3), 9, Decimal(9)), (2, dt.date(2024, 4, 3), 9, None)],
        "product_id long, date_key date, quantity long, line_total decimal(38,2)")
    found = prices.sales_around(prices.price_changes(products), sales).collect()
    # 3 March is 31 days before the change.
    assert [tuple(r)[2:] for r in found] == [(5, 7, 1, 1, 2, 2)]
