import random
import re

import pytest

from routehouse.llm.word_runs import repeated_runs


def runs_of(words, least):
    """Every run, by comparing all pairs of words."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def check(spark, texts, least):
    rows = [(k % 90 or None, text, "clash", 1) for k, text in enumerate(texts)]
    found = repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").coalesce(1), least).collect()
    assert len(found) == len(rows)
    for (doc_id, text, *_), got in zip(rows, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_of(words, least)
        dropped = {k for start, period, length in expected for k in range(start + period, start + length)}
        assert got.doc_id == doc_id and got.n_words == len(words)
        assert [(r.start, r.period, r.length) for r in got.runs] == expected
        assert got.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def phrase(rng, letters):
    root = [rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 9, 17, 40, 75]))]
    if rng.random() < 0.4:
        root += root[:1] * rng.choice([6, 30, 70])  # short periods inside long ones
    return (root * 8)[:rng.randrange(2 * len(root), 6 * len(root) + 1)]


@pytest.mark.parametrize("least", [3, 24])
def test_equals_comparing_all_words(spark, least):
    rng = random.Random(least)
    texts = [None, "", " \n", "one", "a " * 24, "a " * 23, "é\t" * 30]
    for _ in range(120):
        words = []
        for _ in range(rng.choice([1, 3, 6])):
            words += phrase(rng, ["ab", "é", "c"][:rng.choice([1, 2, 3])])
            words += [rng.choice("abcdefgh") for _ in range(rng.choice([0, 3, 40]))]
        texts.append("".join(w + rng.choice([" ", "\n", " \t "]) for w in words))
    check(spark, texts + texts[:20], least)


def test_words_with_few_but_nested_repeats(spark):
    a, b = ["a"], ["a", "b"]
    while len(b) < 1500:
        a, b = b, b + a
    check(spark, [" ".join(b), " ".join(b[:700] * 3)], 24)


def test_very_long_text(spark):
    line = " ".join(f"w{k}" for k in range(5_000))
    text = " ".join([line] * 100) + " end"
    found = repeated_runs(spark.createDataFrame([(1, text), (2, "x " * 600_000)], "doc_id long, text string")).collect()
    assert [[tuple(r) for r in row.runs] for row in found] == [[(0, 500_000, 5_000)], [(0, 600_000, 1)]]
    assert [row.collapsed for row in found] == [f"{line} end", "x"]


def test_empty_table(spark):
    assert repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
