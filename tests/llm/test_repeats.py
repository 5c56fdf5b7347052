"""Near duplicates and repeated passages against brute-force versions on small made-up texts."""

import random
import re

import numpy as np
import pytest

from vaultspark.llm import repeated_passages
from vaultspark.llm.graph import components
from vaultspark.llm import near_duplicates as near
from vaultspark.llm.near_duplicates import near_duplicates, without_near_duplicates
from vaultspark.llm.repeated_passages import without_repeated_passages

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hashes string, node int"


def made_up_texts(seed: int) -> list[tuple]:
    """Random words, with copies, near copies and shared passages put in on purpose."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("a b c d e f g h i j k l m é ñ ß".split(), k=rng.randint(0, 60))) for _ in range(40)]
    passage = " ".join(f"p{i}" for i in range(30))
    for i in range(25):
        words = texts[rng.randrange(40)].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[rng.randrange(40)] + "\n" + passage[rng.randrange(20):] + "\t end")
    texts += ["", " \n ", "A b C", "a B c", "lonely", "x y z", "w " * 3000]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return rows + [(500, None, None, None), (None, texts[3], None, None), (7, texts[7], None, None)]


def shingles(text, size):
    words = SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("size,held", [(2, None), (5, None), (2, 50)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, size, held):
    if held:  # texts count as very long, so bands are cut into many blocks and calls
        monkeypatch.setattr(near, "SHINGLES_PER_BLOCK", held)
        monkeypatch.setattr(near, "SHINGLES_PER_CALL", held)
    rows = made_up_texts(size)
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for i, row in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        smallest = min(ids) if ids else None
        expected.append((row[0], len(sets[i]), smallest, row[0] == smallest))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), size).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_ids_of_any_integer_type_keep_one_document_of_each_group(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, text + " eight nine ten")], "doc_id int, text string")
    kept = without_near_duplicates(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


@pytest.mark.parametrize("bytes_per_group", [12_000_000, 700])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, bytes_per_group):
    monkeypatch.setattr(repeated_passages, "BYTES_PER_GROUP", bytes_per_group)
    rows = made_up_texts(3)
    holder = {}
    for doc_id, text, *_ in rows:
        words = SPLIT.findall(text or "")
        for i in range(len(words) - 12):
            if doc_id is not None:
                run = tuple(words[i:i + 13])
                holder[run] = min(holder.get(run, doc_id), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words = SPLIT.findall(text or "")
        gone = {j for i in range(len(words) - 12) if doc_id is not None and holder[tuple(words[i:i + 13])] < doc_id
                for j in range(i, i + 13)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert any(r.removed for r in found)
    for r in found:
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
    key = lambda r: (r[0] is None, r[0], r[3])
    assert sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in found),
                  key=key) == sorted(expected, key=key)


def test_texts_without_repeats_stay_whole(spark):
    text = " ".join(f"w{i}" for i in range(40))
    row = without_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.removed, row.kept_text) == (40, [], text)


def test_documents_have_one_place_in_columns_and_arrays(spark):
    ids = [0, 1, -1, 7, 2**31, -2**63, 2**63 - 1, *range(0, 10**12, 10**10 + 7)]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    places = {r[0]: r[1] for r in df.select("doc_id", repeated_passages._place(df["doc_id"], 37)).collect()}
    assert [places[i] for i in ids] == repeated_passages._places(np.array(ids, np.int64), 37).tolist()
    assert min(places.values()) >= 0 and len(set(places.values())) > 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert without_repeated_passages(none).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(1, 300), (300, 259)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in [1, 5, 300, *range(200, 260)]} == {1}
