import hashlib
import random

from pyspark.sql import functions as F

import routehouse.llm.suffix_dedup as suffix_dedup
from routehouse.llm.suffix_dedup import remove_repeated_bytes


def expected(rows, width):
    seen, out = set(), []
    for k, text in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone |= set(range(i, i + width))
            seen.add(data[i:i + width])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(1 for i in gone if i - 1 not in gone)
        out.append((k, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("routehouse.llm.repeats.BUCKET_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_BLOCK", 300)
    rng = random.Random(8)
    letters = "abcdeé 😀"
    passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (10, 19, 20, 21, 60, 300)]
    rows = []
    for k in range(300):
        text = ""
        for _ in range(rng.randrange(5)):
            text += rng.choice(passages)[rng.randrange(3):] if rng.random() < .6 else "".join(rng.choice(letters) for _ in range(rng.randrange(50)))
        rows.append((k * 3, text))
    rows += [(2000, None), (2001, ""), (2002, "a" * 500), (2003, "ab" * 300), (-1, "ab" * 15), (2004, "x" + "abc" * 8), (2005, "a" * 500),
             (2006, "short"), (2007, "short")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bucket", F.lit("clash"))
    got = sorted((*r[:5], bytes(r[5])) for r in remove_repeated_bytes(docs, 20).collect())
    assert got == expected(rows, 20)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
