import numpy as np

from routehouse.llm.vector_dedup import plan_tables, similar_vectors


def brute(rows, cosine):
    fit = {k: (np.array(v, float), label) for k, v, label in rows
           if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links, root = {k: 0 for k, _, _ in rows}, {k: k for k, _, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(fit)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            (x, la), (y, lb) = fit[a], fit[b]
            if la == lb and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                links[a] += 1
                links[b] += 1
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return sorted((k, links[k], find(k), find(k) == k) for k in links)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(60):
        base = rng.standard_normal(16)
        for _ in range(int(rng.integers(1, 8))):
            rows.append((len(rows), (base + rng.standard_normal(16) * rng.choice([0, .02, .3])).astype("f4").tolist(), k % 3))
    hot = rng.standard_normal(16).astype("f4").tolist()
    rows += [(1000 + k, hot, 1) for k in range(300)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] + hot[1:], 1), (2004, hot, None),
             (2005, hot[:8], 1), (2006, [], 1), (2007, [float("inf")] * 16, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(map(tuple, similar_vectors(frame, recall=0.9999).collect()))
    assert got == brute(rows, 0.98)


def test_tight_group_larger_than_a_tile(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal(8)
    rows = [(k, (base + rng.standard_normal(8) * .001).tolist(), 0) for k in range(2500)]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    assert (got.component_id == 0).all() and (got.n_links > 2400).all()


def test_tables_reach_the_recall():
    planes, tables = plan_tables(10**9, 0.98, 0.99)
    assert 1 - (1 - (1 - np.arccos(0.98) / np.pi) ** planes) ** tables >= 0.99


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
