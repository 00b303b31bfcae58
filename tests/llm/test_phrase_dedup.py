import hashlib
import random
import re

from pyspark.sql import functions as F

import routehouse.llm.phrase_dedup as phrase_dedup
from routehouse.llm.phrase_dedup import remove_repeated_passages


def expected(rows, width):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in rows}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - width + 1):
            first.setdefault(tuple(words[k][i:i + width]), k)
    out = []
    for k, w in words.items():
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i:i + width])] < k:
                gone |= set(range(i, i + width))
        left = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((k, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    passages = [[rng.choice(["é", "b", "c", "dd", "the"]) for _ in range(n)] for n in (3, 5, 9, 30, 6, 900)]
    rows = []
    for k in range(250):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages)[rng.randrange(2):] if rng.random() < .6 else [f"w{rng.randrange(60)}" for _ in range(rng.randrange(12))]
        rows.append((k * 3, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, "a " * 400), (2004, "a " * 300), (2005, "x a a a a a a"), (-1, "the " * 50)]
    rng.shuffle(rows)
    return rows


def test_removed_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("routehouse.llm.repeats.BUCKET_BYTES", 20_000)
    monkeypatch.setattr(phrase_dedup, "PIECES_PER_BLOCK", 3_000)
    for seed in (1, 2):
        rows = corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bucket", F.lit("clash"))
        assert sorted(map(tuple, remove_repeated_passages(docs, 5).collect())) == expected(rows, 5)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
