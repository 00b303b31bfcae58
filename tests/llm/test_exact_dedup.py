import hashlib
import re

import pytest
from pyspark.sql import functions as F

import routehouse.llm.exact_dedup as exact_dedup
from routehouse.llm.exact_dedup import content_groups


def expected(rows):
    norm = {k: re.sub(r"[\x20\x09-\x0D]", "", t or "") for k, t in rows}
    text = dict(rows)
    groups = {}
    for k in norm:
        groups.setdefault(norm[k], []).append(k)
    out = []
    for k, content in norm.items():
        first = min(groups[content], key=lambda x: (-len(text[x] or ""), x))
        out.append((k, first, len(groups[content]), k == first, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out)


# With one share no beginning of texts is common enough to be divided, with 1000 nearly all are here.
@pytest.mark.parametrize("shares", [1, 4, 1000])
def test_groups_equal_a_dictionary_of_contents(spark, monkeypatch, shares):
    monkeypatch.setattr(exact_dedup, "SHARES", shares)
    rows = [(1, None), (2, ""), (3, " \t\x0b"), (4, "a b"), (5, "ab"), (6, "a\nb"), (7, "A b"), (8, "é\u0085b"), (9, "éb"),
            (10, "x" * 300_000), (11, "x" * 299_999 + " x"), (12, "😀 a"), (13, "😀a ")]
    rows += [(100 + k, "hot  text" + " " * (k % 3)) for k in range(500)] + [(1000 + k, f"text {k % 40}") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("content", F.lit("clash")).withColumn("cut", F.lit(None))
    assert sorted(map(tuple, content_groups(docs).collect())) == expected(rows)


def test_empty_table(spark):
    assert content_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
