"""Remove passages that an earlier document has already, found with Aho-Corasick automata.

Word windows that recur in a smaller doc_id are confirmed over the whole corpus
first.  Each bucket of documents then compiles its confirmed passages into
automata, in shards of bounded size, and streams its documents through them to
locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from routehouse.llm.common import parts, read_corpus, text_slices
from routehouse.llm.hashing import sequence_hashes, span_hashes, prefix_sums, word_spans
from routehouse.llm.repeats import PIECES_PER_BLOCK, SENT, answers, bucketed, firsts, question, read_bits, sorted_texts

WORDS_PER_PATTERN = 400
SHARD_CHARACTERS = 1 << 20


class _Words:
    """The words of a bucket's documents, as hashes and as text with one space after each word."""

    def __init__(self, table: pa.Table, width: int):
        keys, texts = sorted_texts(table)
        texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()),
                                            pa.scalar("\n", pa.large_string()))
        hashes, sizes, counts, plain = [], [], [], []
        for _, data, offsets in text_slices(keys, texts):
            starts, ends, bounds = word_spans(data, offsets)
            hashes.append(span_hashes(prefix_sums(data), starts, ends))
            sizes.append(ends - starts + 1)
            counts.append(np.diff(bounds))
            steps = np.zeros(len(data) + 1, np.int8)
            steps[starts] = 1
            steps[ends + 1] -= 1
            data = data.copy()
            data[ends] = 32
            plain.append(data[np.cumsum(steps[:-1]).astype(bool)])
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        self.ids = keys.to_numpy(zero_copy_only=False)
        self.text = join(plain, np.uint8)
        self.ends = np.r_[0, np.cumsum(join(sizes, np.int64))]
        self.bounds = np.r_[0, np.cumsum(join(counts, np.int64))]
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        inside = owner[width - 1:] == owner[:len(owner) - width + 1] if len(owner) >= width else np.zeros(0, bool)
        self.starts = np.flatnonzero(inside)
        self.windows = sequence_hashes(join(hashes, np.uint64), width)[self.starts]
        self.owner = owner[self.starts]


def _send(width: int, blocks: int):
    def run(table: pa.Table) -> pa.Table:
        words = _Words(table, width)
        first, _ = firsts(words.windows)
        return question(table.column("bucket")[0].as_py(), words.windows[first], words.ids[words.owner[first]], blocks)
    return run


def _passages(words: _Words, repeated: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """(document, first word, word after the last) of runs of repeated windows, long runs in overlapping cuts."""
    starts = words.starts[repeated]
    owner = words.owner[repeated]
    new = np.flatnonzero(np.r_[True, (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])][:len(starts)])
    for a, b in zip(new.tolist(), [*new[1:].tolist(), len(starts)]):
        for k in range(int(starts[a]), int(starts[b - 1]) + 1, WORDS_PER_PATTERN):
            yield int(owner[a]), k, min(k + WORDS_PER_PATTERN, int(starts[b - 1]) + 1) + width - 1


def _locate(words: _Words, repeated: np.ndarray, width: int) -> np.ndarray:
    """Words that an occurrence of a confirmed passage covers."""
    patterns: dict[str, int] = {}
    text = words.text.tobytes().decode("latin-1")  # a character for each byte
    for owner, a, b in _passages(words, repeated, width):
        patterns.setdefault(" " + text[words.ends[a]:words.ends[b]], owner)
    change = np.zeros(len(words.ends), np.int64)
    streams = [(k, " " + text[words.ends[words.bounds[k]]:words.ends[words.bounds[k + 1]]])
               for k in np.unique(words.owner[repeated]).tolist()]
    waiting = iter(patterns.items())
    while True:
        shard, size = ahocorasick.Automaton(), 0
        for pattern, owner in waiting:
            shard.add_word(pattern, (owner, len(pattern) - 1))
            size += len(pattern)
            if size >= SHARD_CHARACTERS:
                break
        if not size:
            break
        shard.make_automaton()
        for k, stream in streams:
            base = words.ends[words.bounds[k]]
            # Confirmed for its first owner, a passage also repeats in every later document.
            found = [(end, size) for end, (owner, size) in shard.iter(stream) if owner <= k]
            if found:
                end, size = np.array(found).T
                np.add.at(change, np.searchsorted(words.ends, base + end - size), 1)
                np.add.at(change, np.searchsorted(words.ends, base + end), -1)
    return np.cumsum(change)[:-1] > 0


def _finish(width: int, blocks: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        words = _Words(docs, width)
        first, place = firsts(words.windows)
        elsewhere = read_bits(marks, 1, words.windows[first], blocks)
        repeated = elsewhere[place] | (words.owner > words.owner[first][place])
        covered = _locate(words, repeated, width)
        kept = words.text[np.repeat(~covered, np.diff(words.ends))]
        count = lambda x: np.add.reduceat(np.r_[x, 0], words.bounds[:-1]) * (np.diff(words.bounds) > 0)
        ends = np.r_[0, np.cumsum(count(np.diff(words.ends) * ~covered))]
        digests = [hashlib.sha256(kept[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
        return pa.table({"doc_id": words.ids, "n_words": np.diff(words.bounds), "n_removed": count(covered.astype(np.int64)),
                         "kept_sha256": digests, "kept": pa.array([kept[a:max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])])})
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word covered by a run of ``width`` words that a document with a smaller doc_id has too.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Words are separated by ASCII white space and compared as they are.
    Passages are judged on the input, not on what is left, and never cross
    documents; repeats inside one document stay.  Null, empty and short texts
    lose nothing.  Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    and ``kept``, the remaining words joined by one space.
    """
    texts, total = bucketed(docs)
    blocks = parts(total // 6, PIECES_PER_BLOCK)
    marks = answers(texts.groupBy("bucket").applyInArrow(_send(width, blocks), SENT), 1, earlier=True)
    return texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(
        _finish(width, blocks), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that earlier documents have."""
    return remove_repeated_passages(read_corpus(spark, source_dir)).drop("kept")
