"""Links between embeddings against all pairs, on made-up and given vectors."""

import numpy as np
from pyspark.sql import functions as F

from vaultspark.llm import embedding_duplicates
from vaultspark.llm.embedding_duplicates import encoded, estimates, near_duplicate_vectors, rotated, unit
from vaultspark.llm.tables import salted_join


def test_estimates_are_unbiased_and_bounded():
    draw = np.random.default_rng(1)
    for width in (1, 48, 1000):
        base = draw.standard_normal((300, width))
        near = base + 0.25 * draw.standard_normal((300, width))
        base, near = unit(base), unit(near)
        signs, _, _, factor = encoded(base, 5)
        _, turned, step, _ = encoded(near, 5)
        estimate, error = estimates(signs, turned, step, factor)
        cosine = (base * near).sum(axis=1)
        gap = np.diag(estimate) - cosine
        assert abs(gap.mean()) < 0.005
        assert (np.abs(gap) < 5 * error * np.sqrt((1 - cosine**2).clip(0)) + 0.02).all()


def test_rotations_keep_inner_products():
    vectors = np.random.default_rng(3).standard_normal((20, 70))
    turned = rotated(vectors, 1, 4)
    assert turned.shape == (20, 128)
    np.testing.assert_allclose(turned @ turned.T, vectors @ vectors.T, atol=1e-9)


def expected(rows, cosine=0.98):
    rows = [(i, [np.nan if x is None else x for x in v or []], k) for i, v, k in rows]
    good = [bool(k is not None and len(v) and np.isfinite(v).all() and np.any(v)) for _, v, k in rows]
    unit = [np.array(v, np.float64) / np.linalg.norm(v) if g else None for (_, v, _), g in zip(rows, good)]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if good[i] and good[j] and len(unit[i]) == len(unit[j]) and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= cosine:
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], n, smallest[g], r[0] == smallest[g]) for r, n, g in zip(rows, links, group))


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 32)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 20] + 0.1 * draw.standard_normal(32)).astype(np.float32).tolist(), i % 20 % 3) for i in range(80)]
    rows += [(300 + i, base[4].tolist(), 1) for i in range(30)] + [(400, base[5].tolist(), None), (5, base[5].tolist(), 2)]
    # One malformed vector among those of its label must not cost the others.
    rows += [(500 + i, base[4].tolist()[:31], 1) for i in range(2)]
    rows += [(401, None, 1), (402, [], 1), (403, [0.0] * 32, 1), (404, [None] + [1.0] * 31, 1), (405, [float("nan")] * 32, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("node", F.lit("clash"))
    found = sorted(map(tuple, near_duplicate_vectors(df.repartition(4)).collect()))
    assert found == expected(rows)
    assert near_duplicate_vectors(df.limit(0)).count() == 0



def test_wide_vectors_large_buckets_and_text_labels(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 7)
    draw = np.random.default_rng(4)
    base = draw.standard_normal((4, 4096))
    rows = [(i, (base[i % 4] + draw.uniform(0.05, 0.2) * draw.standard_normal(4096)).tolist(), "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, [1e300 * (1 + i), 0.0], "a") for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    scaled = [(i, (np.array(v) / np.abs(v).max()).tolist(), k) for i, v, k in rows]
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == expected(scaled)


def test_answers_repeated_for_large_groups_stay_off_the_driver(spark):
    rows, answers = spark.range(1000).withColumn("other", F.col("id") % 7), spark.range(500)
    joined = salted_join(rows, answers, "id", F.col("other"))
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 500


def test_tables_with_a_row_per_vector_are_not_broadcast(spark, monkeypatch):
    draw = np.random.default_rng(4)
    vectors = spark.createDataFrame([(i, draw.standard_normal(8).tolist(), 1) for i in range(40)], "vec_id long, embedding array<double>, label int")
    plans, write = [], embedding_duplicates.written

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(embedding_duplicates, "written", noted)
    plans.append(near_duplicate_vectors(vectors)._jdf.queryExecution().executedPlan().toString())
    assert sum("Join" in plan for plan in plans) >= 5
    assert not any("Broadcast" in plan for plan in plans)
