"""Reports over whole corpora, compared with plain Python over small made-up tables."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultspark.llm import collocations, manifest, packing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented texts with nulls, ties, copies, odd white space and one long document."""
    draw = Random(5)
    words = ["the", "The", "red", "fox", "New", "york", "city", "a", "b.c", "naïve", "日本", "x" * 50, "1,5", "<|endoftext|>"]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", "\n", ". ", "\r\n", " ", " "]) for _ in range(n))

    rows = [(i, text(draw.randrange(60)), draw.choice(["en", "de", None]), draw.choice(["a", "b", "", None, "é"]), i) for i in range(300)]
    rows += [(1000 + i, "new york city is red\n", "en", "a", None) for i in range(50)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "alone", 0), (2002, text(9000), "fr", "long", 1), (2003, " \n\t", "en", "b", 3)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/empty/documents.parquet")
    return folder, rows


def best_phrases(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            inside = any(len(q) > len(phrase) and 100 * b >= 80 * a and any(
                q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in frequent.items())
            cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("least", "most"), [(30, 2000), (4, 25)])
def test_collocations(spark, corpus, least, most):
    folder, rows = corpus
    found = collocations.collocations(spark.read.parquet(f"{folder}/documents.parquet"), least, most)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, least, most)


def test_no_phrases(spark, corpus):
    assert collocations.document_collocations(spark, f"{corpus[0]}/empty").count() == 0


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def grown(leaves):
    """Root of a tree, and the siblings of each leaf as (left, right) per level."""
    nodes, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, groups = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i in range(len(run)):
                for leaf in under[at + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(hashed(*run))
            groups.append(sum(under[at:at + 3], []))
        nodes, under = above, groups
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_manifest(spark, corpus, levels):
    folder, rows = corpus

    def leaf(row, text):
        doc_id, _, lang, source, n_chars = row
        return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    by_source = defaultdict(list)
    for row in sorted(rows):
        by_source[row[3]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf(r, r[1]) for r in by_source[s]]) for s in sources}
    root, tops = grown([trees[s][0] for s in sources])
    expected = {}
    for source, top in zip(sources, tops, strict=True):
        for row, proof in zip(by_source[source], trees[source][1], strict=True):
            changed = row[1] and row[1].replace("\n", "") if crc32(str(row[0]).encode()) % 2 == 0 else row[1]
            digest = leaf(row, changed)
            for left, right in proof + top:
                digest = hashed(left, digest, right)
            expected[row[0]] = (leaf(row, row[1]), trees[source][0], root, hashed(*(a + b for a, b in proof + top)), digest, digest == root)
    found = {r[0]: tuple(r[1:]) for r in manifest.document_manifest(spark, folder, levels).collect()}
    assert found == expected
    assert {row[5] for row in found.values()} == {True, False}


def test_manifest_of_odd_tables(spark, corpus):
    assert manifest.document_manifest(spark, f"{corpus[0]}/empty").count() == 0
    rows = spark.createDataFrame([(None, "s", "x")] * 3 + [(1, None, "y")], "id long, place string, Root string")
    proven = manifest.merkle_manifest(rows.withColumn("leaf", manifest.record_digest("id", "Root")), "place", "id")
    assert proven.columns == ["id", "place", "leaf", "subroot", "root", "proof"]
    assert proven.where(manifest.folded("leaf") == proven.root).count() == 4


def test_packing(spark, corpus, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 40)
    folder, rows = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected[doc_id, piece] = (start, len(part), crc32(np.array(part, "<u4").tobytes()))
    placed = packing.packed_documents(spark, folder).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in placed} == expected
    filled = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
    assert len(filled) == packing.fewest_bins(np.bincount([r.length for r in placed], minlength=4097), 4096)
    assert packing.packed_documents(spark, f"{folder}/empty").count() == 0


def test_sequences_hold_their_pieces(spark):
    pieces = spark.range(40).selectExpr("id", "1 + id % 7 as length", "'x' as Offset", "1 as open").selectExpr(
        "*", "cast(repeat(char(65 + id % 26), cast(length as int)) as binary) as ids")
    found = packing.sequences(pieces, 10).collect()
    assert sorted(b"".join(bytes(r.ids) for r in found)) == sorted(b"".join(bytes(r.ids) for r in pieces.collect()))
    assert all(len(r.ids) == r.length <= 10 for r in found)


def test_bounds_are_never_above_the_best_packing():
    """Sizes cut from full bins need no more bins than those."""
    draw = np.random.default_rng(1)
    for _ in range(200):
        bins = int(draw.integers(1, 9))
        cuts = [np.diff(np.concatenate([[0], np.sort(draw.choice(np.arange(1, 60), draw.integers(0, 5), replace=False)), [60]])) for _ in range(bins)]
        sizes = np.concatenate(cuts)
        assert packing.fewest_bins(np.bincount(sizes, minlength=61), 60) == bins
        packed = packing.best_fit(sizes, 60)
        assert np.bincount(packed, sizes).max() <= 60 and packed.max() + 1 >= bins
    assert packing.fewest_bins(np.bincount([31] * 5 + [40], minlength=61), 60) == 6
