"""Ask, for every piece of every document, whether it also stands elsewhere in the corpus.

Documents are dealt to buckets of a few megabytes.  A bucket settles what
repeats inside it and sends the hash of the first occurrence of each piece, so a
piece that every document carries is sent once a bucket.  Hash ranges (blocks)
compare the buckets' pieces and answer with one bit for each.  The bucket works
out its pieces again, in the same order, and reads the bits.  Buckets are joined
with answers on the same shuffle of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehouse.llm.common import binary, parts

BUCKET_BYTES = 4 << 20
DOCUMENT_BYTES = 64
PIECES_PER_BLOCK = 1 << 20
SENT = "block int, bucket int, cells binary, ids binary, counts binary"
ANSWERS = "bucket int, question int, block int, bits binary"


def bucketed(docs: DataFrame) -> tuple[DataFrame, int]:
    """(doc_id, text, bucket) and the corpus's bytes, with some for each document itself."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + DOCUMENT_BYTES)).first()[0] or 0
    key = F.col("doc_id").cast("long")
    bucket = F.pmod(F.xxhash64(key), F.lit(parts(total, BUCKET_BYTES))).cast("int")
    return docs.select(key.alias("doc_id"), "text", bucket.alias("bucket")), total


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def firsts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first occurrence of each distinct hash, and for every hash its place among those."""
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return first[order], rank[place]


def question(bucket: int, hashes: np.ndarray, owners: np.ndarray, blocks: int) -> pa.Table:
    """Pack a bucket's distinct hashes, given in order of document, by block."""
    block = _block(hashes, blocks)
    order = np.argsort(block, kind="stable")
    found, at = np.unique(block[order], return_index=True)
    cells, ids, counts = np.split(hashes[order], at[1:]), [], []
    for part in np.split(owners[order], at[1:]) if len(found) else []:
        start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        ids.append(part[start])
        counts.append(np.diff(np.r_[start, len(part)]).astype(np.uint32))
    return pa.table({"block": found, "bucket": np.full(len(found), bucket, np.int32),
                     "cells": binary(cells[:len(found)]), "ids": binary(ids), "counts": binary(counts)})


def answers(sent: DataFrame, name: int, earlier: bool) -> DataFrame:
    """A bit for each hash sent: whether another bucket has it too, or has it in an earlier document."""
    def judge(table: pa.Table) -> pa.Table:
        column = lambda k, kind: [np.frombuffer(x, kind) for x in table.column(k).to_pylist()]
        cells = column("cells", np.uint64)
        sizes = [len(c) for c in cells]
        cells = np.concatenate(cells)
        owners = np.repeat(np.concatenate(column("ids", np.int64)), np.concatenate(column("counts", np.uint32)))
        order = np.lexsort((owners, cells)) if earlier else np.argsort(cells)
        new = np.r_[True, cells[order[1:]] != cells[order[:-1]]]
        bits = np.empty(len(cells), bool)
        bits[order] = ~new if earlier else ~new | ~np.r_[new[1:], True]
        return pa.table({"bucket": table.column("bucket"), "question": np.full(len(sizes), name, np.int32),
                         "block": table.column("block"),
                         "bits": binary([np.packbits(b) for b in np.split(bits, np.cumsum(sizes)[:-1])])})
    return sent.groupBy("block").applyInArrow(judge, ANSWERS)


def read_bits(table: pa.Table, name: int, hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The answers to ``question`` for the same hashes."""
    block = _block(hashes, blocks)
    count = np.bincount(block, minlength=blocks) if len(hashes) else np.zeros(blocks, int)
    bits = np.empty(len(hashes), bool)
    found = sorted((b, x) for q, b, x in zip(*(table.column(k).to_pylist() for k in ("question", "block", "bits"))) if q == name)
    if found:
        bits[np.argsort(block, kind="stable")] = np.concatenate(
            [np.unpackbits(np.frombuffer(x, np.uint8), count=count[b]) for b, x in found]).astype(bool)
    return bits


def sorted_texts(table: pa.Table) -> tuple[pa.Array, pa.Array]:
    """A bucket's documents in order of doc_id, so that every pass sees them alike."""
    table = table.sort_by("doc_id").combine_chunks()
    column = lambda k: table.column(k).chunk(0) if table.num_rows else pa.array([], table.schema.field(k).type)
    return column("doc_id"), column("text")
