import os
import tempfile

import duckdb
import pytest

from vaultspark.session import build_session

FEEDS = ("customer_feed", "product_feed", "order_feed", "order_item_feed", "landing_lines", "load_manifest",
         "orders", "lineitem")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "vaultspark-tests", shuffle_partitions=8)
    if not session.conf.get("vaultspark.warehouse.dir", None):
        session.conf.set("vaultspark.warehouse.dir", tempfile.mkdtemp(prefix="vaultspark-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    yield con
    con.close()
