"""Pack documents into training sequences of fixed length with as little padding as possible.

Only lengths decide what fits together, so the packing is planned on the number
of pieces of each length, a table no longer than the sequence, and each planned
sequence layout is repeated as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.common import keep, read_corpus
from routehouse.llm.running import running_totals, shuffled
from routehouse.llm.tokens import byte_bpe, token_ids, tokenizer_folder

LENGTH = 2048
SEPARATOR = 0


def _pieces(folder: str, length: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(folder)
        for batch in batches:
            keys, out = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(separator))
                start, end = 0, len(ids) % length or min(length, len(ids))
                piece = 0
                while start < len(ids):
                    keys.append(row)
                    out.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + length, piece + 1
            if out:
                piece, start, size, crc = (pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64())))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys)), piece, start, size, crc],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _largest(counts: np.ndarray, most: int) -> int:
    """The largest length up to ``most`` that still has pieces; 0 if none."""
    found = np.flatnonzero(counts[:max(0, most) + 1])
    return int(found[-1]) if len(found) else 0


def _best_two(counts: np.ndarray, gap: int) -> tuple[int, int]:
    """Two remaining lengths whose sum comes closest to ``gap`` without exceeding it."""
    have = np.flatnonzero(counts[:gap])
    if not len(have):
        return 0, 0
    partner = np.searchsorted(have, gap - have, "right") - 1
    # A length with one piece left can't be its own partner.
    partner -= (partner >= 0) & (have[np.maximum(partner, 0)] == have) & (counts[have] < 2)
    total = np.where(partner >= 0, have + have[np.maximum(partner, 0)], 0)
    k = int(total.argmax())
    return (int(have[k]), int(have[partner[k]])) if total[k] else (0, 0)


def plan_sequences(counts: np.ndarray, length: int = LENGTH) -> list[tuple[list[int], int]]:
    """Layouts, as lists of piece lengths, and how many sequences use each.

    Best-two-fit: fill a sequence with the largest pieces that fit, then replace
    its smallest piece by two unpacked ones if they fill the gap better.
    ``counts[n]`` is the number of pieces of length n.  Each layout is repeated
    until a length in it runs short, so there are at most as many layouts as
    lengths, give or take the last pieces of each.
    """
    counts = counts.copy()
    plan = []
    while (first := _largest(counts, length)):
        layout, free, rest = [], length, counts.copy()
        while (size := _largest(rest, free)):
            layout.append(size)
            rest[size] -= 1
            free -= size
        if free and len(layout) > 1:
            smallest = layout[-1]
            pair = _best_two(rest, free + smallest)
            if sum(pair) > smallest:
                layout[-1:] = pair
        used = np.bincount(layout, minlength=len(counts))
        needed = np.flatnonzero(used)
        times = int((counts[needed] // used[needed]).min())
        counts -= used * times
        plan.append((layout, times))
    return plan


def pack_documents(docs: DataFrame, length: int = LENGTH, separator: int = SEPARATOR, tokenizers: str | None = None) -> DataFrame:
    """Place every document, as tokens and a separator, in a sequence of at most ``length`` tokens.

    ``docs`` has ``doc_id`` (not null, may repeat) and ``text``; other columns are
    ignored.  Null and empty texts are a lone separator.  Documents over
    ``length`` are cut into full pieces after a shorter first one.  Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; sequences have no gaps inside.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = keep(texts.mapInArrow(_pieces(tokenizer_folder(tokenizers), length, separator),
                                   "doc_id long, piece int, start long, length long, ids_crc32 long"), "packing-pieces")
    found = pieces.groupBy("length").count().collect()
    counts = np.zeros(length + 1, np.int64)
    for size, count in found:
        counts[size] = count
    slots, base, seen = [], 0, np.zeros(length + 1, np.int64)
    for layout, times in plan_sequences(counts, length):
        offset = 0
        for size in layout:
            slots.append((size, int(seen[size]), times, base, offset))
            seen[size] += times
            offset += size
        base += times
    # The plan has a row per place in a layout, whatever the number of documents.
    plan = docs.sparkSession.createDataFrame(slots, "length long, _from long, _times long, _base long, offset long")
    order = pieces.withColumn("_order", shuffled("doc_id", "piece"))
    ranked = running_totals(order, ["length"], "_order", ["doc_id", "piece"], "length", int(counts.sum())).drop("_order", "before")
    inside = (F.col("place") >= F.col("_from")) & (F.col("place") < F.col("_from") + F.col("_times"))
    return (ranked.join(F.broadcast(plan), "length").where(inside)
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("_base") + F.col("place") - F.col("_from")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, source_dir))
