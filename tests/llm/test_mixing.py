import re

import numpy as np

from routehouse.llm.mixing import mix_sources, seats, shard_quotas


def fair_targets(sizes, weights, most=3):
    """Raise every source's level step by step until the total is used."""
    low, high = 0.0, float(most * sum(sizes) + 1)
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(most * s, level * w) for s, w in zip(sizes, weights)) < sum(sizes):
            low = level
        else:
            high = level
    return [min(most * s, high * w) for s, w in zip(sizes, weights)]


def test_targets_and_taken_words(spark):
    rng = np.random.default_rng(3)
    names = ["a", "b", "Z", "é", None, "none"]
    rows = [(k, " ".join(["w"] * int(rng.integers(1, 60))), names[int(rng.choice(5, p=[.5, .02, .2, .08, .2]))]) for k in range(3000)]
    rows += [(9000, None, "none"), (9001, " \n", "none"), (9002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, _ in rows}
    assert dict(zip(got.doc_id, got["size"])) == size and len(got) == len(rows)
    got["source"] = got.source.where(got.source.notna(), "~null")
    order = sorted(set(got.source) - {"~null"}) + ["~null"]
    totals = got.groupby("source")["size"].sum()
    targets = dict(zip(order, fair_targets([totals[s] for s in order], [(5, 2, 1)[k % 3] for k in range(len(order))])))
    for source, part in got.groupby("source"):
        assert (part.source_size == totals[source]).all()
        assert np.allclose(part.target, targets[source], rtol=1e-6, atol=1e-6)
        assert abs(part.taken.sum() - targets[source]) <= 5
    assert (got.taken <= 3 * got["size"]).all()
    again = mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(got.doc_id, got.taken))


def test_seats_equal_a_highest_quotient_loop(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, **{f"s{k}": 0.3 for k in range(30)}}
    won = dict.fromkeys(votes, 0)
    for _ in range(40):
        won[max(votes, key=lambda s: (votes[s] / (2 * won[s] + 1), votes[s]))] += 1
    frame = spark.createDataFrame(list(votes.items()), "source string, target double")
    assert {r.source: r.won for r in seats(frame, 40).collect()} == won
    quotas = shard_quotas(frame, 4, 40).groupBy("shard").sum("blocks").collect()
    assert sorted(map(tuple, quotas)) == [(k, 10) for k in range(4)]


def test_small_sources_beside_a_huge_one_get_their_target(spark):
    rows = [(k, "w " * 20_000, "huge") for k in range(300)] + [(1000 + k, "w " * (k % 9 + 1), f"s{k}") for k in range(200)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    small = got[got.source != "huge"]
    assert (small.taken == 3 * small["size"]).all()
    assert got.taken.sum() == got["size"].sum()


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
