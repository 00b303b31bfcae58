import random
import re
import tracemalloc

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from routehouse.llm.jaccard_join import jaccard_groups, ngram_sets, overlaps

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width, threshold):
    """Every pair compared as Python sets, then a union-find."""
    sets = {}
    for key, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[key] = ({tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
                     or ({tuple(words)} if words else set()))
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((k, len(s), find(k)) for k, s in sets.items())


def run(spark, rows, width=4, threshold=85):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("clash"))
    return sorted(map(tuple, jaccard_groups(docs, width, threshold).collect()))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(30)]
    rows, key = [], 0
    for size in (6, 7, 12, 40, 200):
        for _ in range(6):
            base = [f"w{rng.randrange(500)}" for _ in range(size)]
            for edits in (0, 0, 1, 2, size // 40, size // 20):
                key += rng.randrange(1, 5)
                text = edited(rng, base, edits)
                rows.append((key, text + " " + " ".join(passage) if rng.random() < .4 else text))
    rows += [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "One"), (9005, "one\x0b"), (9006, "a b c"), (9007, "A  b\nc"),
             (9008, "é b   x y z"), (-3, "One")]
    rng.shuffle(rows)
    assert run(spark, rows) == expected(rows, 4, 85)
    assert run(spark, rows, 5, 80) == expected(rows, 5, 80)


def test_large_group_of_near_copies_spans_tiles(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = [(k, edited(rng, base, rng.randrange(4))) for k in range(1700)]
    got = run(spark, rows)
    assert got == expected(rows, 4, 85)


def test_empty_table(spark):
    assert run(spark, []) == []


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="aAbB \t\x0bé\u0085", max_size=40), max_size=12))
def test_odd_texts(spark, texts):
    rows = list(enumerate(texts))
    assert run(spark, rows, 2, 60) == expected(rows, 2, 60)


def test_overlaps_of_many_common_columns_take_little_memory():
    rng = np.random.default_rng(6)
    left, right = ([np.flatnonzero(rng.random(12_000) < .5).astype(np.uint64) for _ in range(40)] for _ in range(2))
    tracemalloc.start()
    got = overlaps(left, right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert peak < 100 << 20


def test_many_texts_are_hashed_in_little_memory():
    # Made-up texts of three letters.
    letters = np.random.default_rng(1).choice(np.frombuffer(b"abc ", np.uint8), 6 << 20)
    offsets = np.arange(0, len(letters) + 1, 2048)
    tracemalloc.start()
    sets = ngram_sets(letters, offsets, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * len(letters)
    for k in (0, 1500, len(offsets) - 2):
        alone = ngram_sets(letters[offsets[k]:offsets[k + 1]], np.array([0, 2048]), 4)
        assert len(sets) == len(offsets) - 1 and np.array_equal(alone[0], sets[k])
