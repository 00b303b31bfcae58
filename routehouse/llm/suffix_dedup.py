"""Remove byte strings that occurred earlier in the corpus.

Two suffixes of the corpus repeat each other when they agree in their first
``width`` bytes.  Only a sample of suffixes is compared at first: those that
start with the smallest 40-byte hash of some window.  Equal windows have equal
samples, so a window whose sample stands nowhere else is unique.  The order of
all other suffixes is then settled from the samples that do recur, bucket by
bucket and hash range by hash range, each sorted in bounded memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.common import binary, keep, parts, read_corpus, text_slices
from routehouse.llm.hashing import window_hashes
from routehouse.llm.repeats import ANSWERS, PIECES_PER_BLOCK, SENT, answers, bucketed, firsts, question, read_bits, sorted_texts

COPIES, SAMPLES, WINDOWS = 0, 1, 2


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _samples(data: np.ndarray, width: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every sampled suffix of a text, and for each window the smallest hash inside it."""
    grams = window_hashes(data, sample)
    reach = width - sample + 1
    least = _sliding(grams, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    return grams[grams == _sliding(np.concatenate([edge, least, edge]), reach, np.maximum)], least


class _Suffixes:
    """The samples of a bucket's texts; copies of earlier documents are left out."""

    def __init__(self, table: pa.Table, copies: np.ndarray, width: int, sample: int):
        keys, texts = sorted_texts(table)
        self.ids = keys.to_numpy(zero_copy_only=False)
        self.copy = np.isin(self.ids, copies)
        self.texts = [data[a:b] for _, data, offsets in text_slices(keys, texts) for a, b in zip(offsets[:-1], offsets[1:])]
        self.long = [k for k, t in enumerate(self.texts) if len(t) >= width and not self.copy[k]]
        self.width, self.sample = width, sample
        found = [_samples(self.texts[k], width, sample) for k in self.long]
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        self.owners = np.repeat(self.ids[self.long], [len(h) for h, _ in found])
        self.least = [least for _, least in found]

    def windows(self, elsewhere: np.ndarray, first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Hashes and documents of the windows whose sample recurs, and their starts in each long text."""
        often = np.bincount(place, minlength=len(first)) > 1
        recurring = np.sort(self.hashes[first][elsewhere | often])
        hashes, starts = [np.zeros(0, np.uint64)], []
        for k, least in zip(self.long, self.least):
            run = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
            at = np.minimum(np.searchsorted(recurring, least[run]), max(0, len(recurring) - 1))
            hit = recurring[at] == least[run] if len(recurring) else np.zeros(len(run), bool)
            found = np.flatnonzero(np.repeat(hit, np.diff(np.r_[run, len(least)])))
            starts.append(found)
            if len(found):
                hashes.append(window_hashes(self.texts[k], self.width)[found])
        return np.concatenate(hashes), np.repeat(self.ids[self.long], [len(s) for s in starts]), starts


def _copies(marks: pa.Table) -> np.ndarray:
    found = [np.frombuffer(b, np.int64) for q, b in zip(marks.column("question").to_pylist(), marks.column("bits").to_pylist()) if q == COPIES]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _send_samples(width: int, sample: int, blocks: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return question(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks)
        texts = _Suffixes(docs, _copies(marks), width, sample)
        first, _ = firsts(texts.hashes)
        return question(docs.column("bucket")[0].as_py(), texts.hashes[first], texts.owners[first], blocks)
    return run


def _recurring_windows(docs: pa.Table, marks: pa.Table, width: int, sample: int, blocks: int):
    texts = _Suffixes(docs, _copies(marks), width, sample)
    first, place = firsts(texts.hashes)
    return texts, *texts.windows(read_bits(marks, SAMPLES, texts.hashes[first], blocks), first, place)


def _send_windows(width: int, sample: int, blocks: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        _, hashes, owners, _ = _recurring_windows(docs, marks, width, sample, blocks)
        first, _ = firsts(hashes)
        return question(docs.column("bucket")[0].as_py(), hashes[first], owners[first], blocks)
    return run


def _finish(width: int, sample: int, blocks: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        texts, hashes, _, starts = _recurring_windows(docs, marks, width, sample, blocks)
        first, place = firsts(hashes)
        repeated = read_bits(marks, WINDOWS, hashes[first], blocks)[place]
        repeated |= first[place] != np.arange(len(hashes))
        marked = dict(zip(texts.long, np.split(repeated, np.cumsum([len(s) for s in starts])[:-1])))
        found = dict(zip(texts.long, starts))
        rows = []
        for k, data in enumerate(texts.texts):
            change = np.zeros(len(data) + 1, np.int32)
            if texts.copy[k] and len(data) >= width:
                change[0] = 1
            elif k in found:
                at = found[k][marked[k]]
                change[at] += 1
                change[at + width] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone]
            rows.append((len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), hashlib.sha256(kept).hexdigest(), kept.tobytes()))
        sizes, removed, spans, digests, kept = zip(*rows)
        return pa.table({"doc_id": texts.ids, "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64()), "kept_sha256": digests, "kept": pa.array(kept, pa.binary())})
    return run


def _copies_by_bucket(texts: DataFrame) -> DataFrame:
    """Per bucket, the documents whose whole text a smaller doc_id has."""
    digests = keep(texts.select("doc_id", "bucket", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "text-digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table.column("bucket")[:1], "question": pa.array([COPIES], pa.int32()), "block": pa.array([0], pa.int32()),
                         "bits": binary([table.column("doc_id").to_numpy()])})
    return keep(digests.join(first, "digest").where("doc_id > first").select("bucket", "doc_id").groupBy("bucket").applyInArrow(pack, ANSWERS),
                "text-copies")


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts earlier.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Texts are UTF-8 bytes, null is empty.  Earlier means in a smaller
    doc_id, or before it in the same document; occurrences may overlap.  Strings
    are judged on the input, not on what is left, and never cross documents.
    Texts shorter than ``width`` lose nothing.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` and ``kept``, the
    remaining bytes, which may no longer be whole characters.
    """
    sample = max(1, width * 2 // 5)
    texts, total = bucketed(docs)
    copies = _copies_by_bucket(texts)
    blocks = parts(total // 8, PIECES_PER_BLOCK)
    by_bucket = lambda marks: texts.groupBy("bucket").cogroup(marks.groupBy("bucket"))
    samples = copies.union(answers(by_bucket(copies).applyInArrow(_send_samples(width, sample, blocks), SENT), SAMPLES, earlier=False))
    windows = answers(by_bucket(samples).applyInArrow(_send_windows(width, sample, blocks), SENT), WINDOWS, earlier=True)
    return by_bucket(samples.union(windows)).applyInArrow(
        _finish(width, sample, blocks), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred earlier."""
    return remove_repeated_bytes(read_corpus(spark, source_dir)).drop("kept")
