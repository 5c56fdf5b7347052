"""CSV folders keep odd text, a missing folder fails alone, and erased values leave no file behind."""

import datetime as dt
import glob

from vaultspark import retail
from vaultspark.model import LoadContext
from vaultspark.plans import bronze, privacy
from vaultspark.session import new_run_dir
from vaultspark.sources.layout import write_csv
from vaultspark.sources.store import TableStore

TS = dt.datetime(2025, 1, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)


def _customer(key, text):
    return (key, text, None, "", "5", "a,b", 'say "hi"', "tx ", "00501", None, None, "f.csv", TS, TS)


def test_csv_folders_keep_text_and_report_a_missing_folder(spark):
    # Text made up for the test: line breaks, quotes, backslashes and non-ASCII letters.
    texts = ["two\nlines", "carriage\rreturn", "both\r\n", " \\", '"', "žluť", "", None, 'x\\",y', "\n"]
    rows = spark.createDataFrame([_customer(i, t) for i, t in enumerate(texts)], retail.CUSTOMER_SCHEMA)
    landing = new_run_dir(spark, "csv-test")
    write_csv(rows, f"{landing}/customers")
    got = {r.table_name: r for r in bronze.csv_control_totals(spark, landing).collect()}
    assert got["orders"][1:] == ("failed", 0, 0, 0)
    n = len(texts)
    per_row = sum(len(v) for v in _customer(0, "") if isinstance(v, str))
    assert got["customers"][1:] == ("success", n, 3 * n + 1, n * per_row + sum(len(t or "") for t in texts))
    loaded, _ = bronze._csv_loaded(spark, landing)
    assert loaded.bronze.read("customers").select(*rows.columns).exceptAll(rows).isEmpty()


def test_erasure_leaves_no_old_file_and_repeats(spark, tmp_path):
    store, ctx = TableStore(spark, str(tmp_path)), LoadContext.new()
    rows = spark.createDataFrame([_customer(1, "Ada"), _customer(1, "Ada"), _customer(2, "Bo"), _customer(None, "Cy")],
                                 retail.CUSTOMER_SCHEMA)
    store.write(rows, "customers")
    store.write(rows.withColumnRenamed("extract_ts", "load_timestamp"), "sat_customer_details")
    requests = spark.createDataFrame([(1,), (1,), (9,)], "customer_id long")
    results = []
    for _ in range(2):
        assert privacy.erase_customers(store, requests, ctx) == {t: [] for t in privacy.CUSTOMER_TABLES}
        assert all(len(glob.glob(f"{tmp_path}/{t}/*")) == 1 for t in privacy.CUSTOMER_TABLES)
        results.append([sorted(map(repr, store.read(t).collect())) for t in privacy.CUSTOMER_TABLES])
    assert results[0] == results[1]
    names = sorted((r.customer_id or 0, r.first_name or "") for r in store.read("customers").collect())
    assert names == [(0, "Cy"), (1, ""), (1, ""), (2, "Bo")]


def test_versions_of_other_runs_are_left_alone(spark, tmp_path):
    first, second = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    first.write(spark.range(1), "t")
    second.write(spark.range(2), "t")
    second.write(spark.range(3), "t")
    assert second.drop_replaced("t") == first.written["t"]
    assert second.read("t").count() == 3 and len(second.versions("t")) == 2
