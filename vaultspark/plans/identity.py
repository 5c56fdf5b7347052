"""Link customers that are registered under several ids, next to their hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.functions.hashing import hash_key
from vaultspark.model import RECORD_SOURCE, LoadContext
from vaultspark.operators import vault
from vaultspark.operators.same_as import same_customers
from vaultspark.sources.store import TableStore


def link_same_customers(customers: DataFrame, store: TableStore, context: LoadContext | None = None) -> DataFrame:
    """Write hub_customer and link_customer_same_as to ``store``; each linked customer with their master id and group size.

    The link holds both hub hash keys, so a query that follows it counts a
    person once, whichever source system an order came from.
    """
    loaded = (context or LoadContext.new()).load_ts
    store.write(vault.hub(customers, "customer_id", "customer_key"), "hub_customer")
    store.write(same_customers(customers).select(
        "customer_id", "same_as_id", "group_size", hash_key("customer_id").alias("hash_key"), hash_key("same_as_id").alias("same_as_hash_key"),
        F.lit(loaded).cast("timestamp").alias("load_timestamp"), F.lit(RECORD_SOURCE).alias("record_source")), "link_customer_same_as")
    return store.read("link_customer_same_as").select("customer_id", "same_as_id", "group_size")
