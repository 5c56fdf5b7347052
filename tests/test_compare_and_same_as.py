"""Row differences and same-customer groups, compared with plain Python over made-up rows."""

import datetime as dt
from collections import Counter
from random import Random

import pytest

from vaultspark import retail
from vaultspark.operators.compare import differing_parts, row_differences
from vaultspark.operators.same_as import connected, same_customers
from vaultspark.plans.identity import link_same_customers
from vaultspark.sources.store import TableStore


@pytest.mark.parametrize("levels", [1, 2])
def test_row_differences(spark, levels):
    draw = Random(levels)
    source = [(draw.choice([None, *range(400)]), draw.choice([None, "a", "b"]), draw.choice([None, "a"])) for _ in range(900)]
    copy = [(i, b, a) if i and i % 90 == 0 else (i, a, b) for i, a, b in source if i is None or i % 70] + source[:3]
    frames = [spark.createDataFrame(rows, "id int, one string, two string") for rows in (source, copy)]
    counts = Counter(source), Counter(copy)
    expected = {(*row, counts[0][row], counts[1][row]) for row in counts[0] | counts[1] if counts[0][row] != counts[1][row]}
    assert {tuple(r) for r in row_differences(*frames, ["id"], levels).collect()} == expected
    swapped = row_differences(frames[1], frames[0].select("two", "id", "one"), ["id"], levels)
    assert {(*r[:3], r[4], r[3]) for r in swapped.collect()} == expected
    assert row_differences(frames[0], frames[0].repartition(5), ["id"]).isEmpty()


def test_only_differing_parts_are_compared(spark):
    rows = spark.range(5000).selectExpr("id", "id as _place")
    changed = rows.where("id != 17")
    assert [r.part for r in differing_parts(rows, changed, ["id"]).collect()] == [17]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups(rows):
    latest = {}
    for r in rows:
        if r[0] is not None:
            latest[r[0]] = max(latest.get(r[0], r[12]), r[12])
    plain = lambda text: (text or "").strip(" ").lower() or None
    people = [(r[0], plain(r[1]), plain(r[2]), plain(r[3]), plain(r[4]), plain(r[5]), plain(r[8])) for r in rows if r[0] is not None and latest[r[0]] == r[12]]
    parent = {p[0]: p[0] for p in people}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in people:
        for b in people:
            contact = (a[3] and a[3] == b[3]) or (a[4] and a[4] == b[4]) or (a[5] and a[6] and a[5:] == b[5:])
            if contact and all((a[1], a[2], b[1], b[2])) and one_edit(f"{a[1]} {a[2]}", f"{b[1]} {b[2]}"):
                low, high = sorted((root(a[0]), root(b[0])))
                parent[low] = high
    members = Counter(map(root, parent))
    return {(i, root(i), members[root(i)]) for i in parent if members[root(i)] > 1}


def test_same_customers(spark, tmp_path):
    draw, day = Random(3), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(500):
        key = draw.choice([None, i, i, i, i // 2])
        rows.append((key, draw.choice(["Ann", "ann ", "Anna", "Amn", "Žofie", "Zofie", None, ""]), draw.choice(["Lee", "Le", "Leen", "Loe", "L", " ", None]),
                     draw.choice([None, "", f"e{draw.randrange(150)}@x.example"]), draw.choice([None, f"555-{draw.randrange(90):04}"]),
                     draw.choice(["1 Elm St", "2 Elm St", None]), None, None, draw.choice(["00501", None, f"{draw.randrange(40):05}"]), None, None,
                     "f.csv", day + dt.timedelta(days=draw.randrange(2)), day))
    customers = spark.createDataFrame(rows, retail.CUSTOMER_SCHEMA)
    expected = groups(rows)
    assert len({r[1] for r in expected}) > 5
    assert {tuple(r) for r in same_customers(customers).collect()} == expected
    store = TableStore(spark, str(tmp_path))
    assert link_same_customers(customers, store).count() == len(expected)
    hashes = {r.hash_key for r in store.read("hub_customer").collect()}
    assert {r.same_as_hash_key for r in store.read("link_customer_same_as").collect()} <= hashes
    assert same_customers(customers.limit(0)).isEmpty()


def test_long_chains_are_one_group(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.range(1000, 1003).selectExpr("id", "1000L"))
    assert Counter(r.component for r in connected(links).collect()) == {299: 300, 1002: 3}
