"""Find customers that are registered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.operators.latest import latest_rows
from vaultspark.operators.spread import spread_join
from vaultspark.session import checkpointed


def _plain(column: str) -> Column:
    """Text as it is compared: lower case, no surrounding spaces, NULL if empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def _tied(members: DataFrame, place: str) -> DataFrame:
    """Links (a, b) from every member (``id``) of a ``place`` to the smallest one there."""
    lowest = members.groupBy(place).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high")
    return spread_join(members, lowest, place, ["id"]).where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b"))


def matches(customers: DataFrame) -> DataFrame:
    """Links (a, b) that connect all customers whose full names are at most one edit apart and who share a contact.

    A contact is an email address, a phone number, or an address with its zip
    code.  Customers of one name and contact are tied to one of them, who then
    stands for all.  Two names of one length are one edit apart if they agree
    after one character is masked, and all names that share a mask are.  A
    longer name is one edit from a shorter one if it equals it without one of
    its characters.  So names are found by equality, and links grow with the
    customers, never with the pairs at a busy phone number.
    """
    contacts = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("email", _plain("email")), ("phone", _plain("phone")),
        ("address", F.when(_plain("address").isNotNull() & _plain("zip_code").isNotNull(), F.to_json(F.array(_plain("address"), _plain("zip_code"))))))))
    people = customers.select(F.col("customer_id").alias("id"), F.concat(_plain("first_name"), F.lit(" "), _plain("last_name")).alias("name"),
                              F.explode(contacts).alias("contact")).where("name is not null and contact.value is not null")
    people = checkpointed(people.withColumn("place", F.struct("contact", "name")).select("id", "place").distinct())

    named = people.groupBy("place").agg(F.min("id").alias("id")).select("id", "place.contact", "place.name")
    shared = named.groupBy("contact").count().where("count > 1").select("contact")
    named = checkpointed(spread_join(named, shared, "contact", ["name"]))
    at = named.withColumn("i", F.explode(F.sequence(F.lit(1), F.length("name")))).selectExpr(
        "id", "contact", "left(name, i - 1) as head", "substring(name, i + 1) as tail")
    masked = at.select("id", F.struct("contact", "head", "tail").alias("place"))
    shorter = at.select("id", F.struct("contact", F.concat("head", "tail").alias("name")).alias("place")).distinct()
    whole = named.select(F.col("id").alias("b"), F.struct("contact", "name").alias("place"))
    one_less = spread_join(shorter, whole, "place", ["id"]).where("id != b").select(F.col("id").alias("a"), "b")
    return _tied(people, "place").union(_tied(masked, "place")).union(one_less)


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the largest id reachable.

    In every pass each id points its neighbours, and itself, at the largest of
    them.  Paths at least halve, so few passes are needed, each linear in the links.
    """
    edges, state = checkpointed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        highest = both.groupBy("a").agg(F.greatest(F.max("b"), F.first("a")).alias("top"))
        tied = spread_join(both, highest, "a", ["b"]).select(F.explode(F.array(F.struct("b", "top"), F.struct(F.col("a").alias("b"), "top"))).alias("e"))
        edges = checkpointed(tied.select(F.col("e.b").alias("a"), F.col("e.top").alias("b")).where("a != b").distinct())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def same_customers(customers: DataFrame) -> DataFrame:
    """Customers who are the same as at least one other: customer_id, same_as_id (the group's largest) and group_size.

    Each customer counts with all rows at their latest extract; rows without
    an id are left out.  Being the same carries over: a chain of matches is one
    group.
    """
    members = connected(matches(latest_rows(customers, "customer_id")))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return spread_join(members, sizes, "component", ["id"]).select(
        F.col("id").alias("customer_id"), F.col("component").alias("same_as_id"), "group_size")
