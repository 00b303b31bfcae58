"""Join documents whose sets of word n-grams overlap, as a blocked sparse matrix product.

The matrix has a row per distinct n-gram set and a column per n-gram.  Two rows
link when 100 * |A and B| >= threshold * |A or B|.  Three bounds that follow
from the set sizes keep the product sparse, and none of them loses a link:

* a linked pair shares at least ``threshold`` % of the larger set, so among the
  n-grams with the smallest hashes (about half of each set) it shares a known
  minimum; rows that share fewer with all other rows together are dropped;
* of those shared columns only the rarest need to be looked at to find partners,
  so a passage that thousands of documents carry ties nobody together;
* in the product itself, pairs whose overlap stays below the bound are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.common import binary, keep, parts, read_corpus, text_slices
from routehouse.llm.components import connected_components, local_labels
from routehouse.llm.hashing import mix, sequence_hashes, word_hashes
from routehouse.llm.tiles import blocks_for, tiled

CELLS_PER_BLOCK = 1 << 20
ROWS_PER_TILE = 1024
BYTES_PER_TILE = 12 << 20
DENSE_COLUMN = 24
# So many row pairs are listed at a time, in arrays that are small beside the rows.
PAIRS_AT_ONCE = 1 << 20
# Texts are hashed so many bytes at a time; hashing takes some fifty times their size.
HASHED_AT_ONCE = 1 << 20


def ngram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    half = len(offsets) // 2
    if len(data) > HASHED_AT_ONCE and len(offsets) > 2:
        cut = offsets[half]
        return ngram_sets(data[:cut], offsets[:half + 1], width) + ngram_sets(data[cut:], offsets[half:] - cut, width)
    words, bounds = word_hashes(data, offsets, lower=True)
    grams = sequence_hashes(words, width)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            found = np.sort(grams[a:b - width + 1])
            distinct = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            sets.append(found[distinct])
        else:
            sets.append(sequence_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets


def _least_overlap(size, threshold: int):
    return -(-threshold * size // 100)


def _sure_shared(size):
    """How many of the smallest shared n-grams are looked for: grows with the set."""
    return 1 + size * 7 // 20


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit digests of each set; the first also names the set's row."""
    return np.array([[s.sum(dtype=np.uint64), mix(s ^ np.uint64(1)).sum(dtype=np.uint64)] for s in sets],
                    np.uint64).reshape(-1, 2).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in text_slices(batch.column(0), batch.column(1)):
                sets = ngram_sets(data, offsets, width)
                digests = _digests(sets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1])],
                    ["doc_id", "n_shingles", "d1", "d2"])
    return run


def _cells(width: int, threshold: int, blocks: int):
    """The rows' cells with the smallest hashes, cut into column blocks by hash range and packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), batch.column(1), 1 << 23):
                sets = ngram_sets(data, offsets, width)
                names, first = np.unique(_digests(sets)[:, 0], return_index=True)
                sizes = np.array([len(sets[k]) for k in first])
                # Smaller sets can only link with equal ones.
                wide = 100 * sizes >= threshold * (sizes + 1)
                names, first, sizes = names[wide], first[wide], sizes[wide]
                if not len(first):
                    continue
                taken = sizes - _least_overlap(sizes, threshold) + _sure_shared(sizes)
                cells = np.concatenate([sets[k][:n] for k, n in zip(first, taken)])
                owner = np.repeat(np.arange(len(first)), np.minimum(taken, sizes))
                block = ((cells >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(block, kind="stable")
                found, at = np.unique(block[order], return_index=True)
                packed = [np.unique(o, return_counts=True) for o in np.split(owner[order], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), binary(np.split(cells[order], at[1:])), binary([names[o] for o, _ in packed]),
                     binary([sizes[o].astype(np.int32) for o, _ in packed]), binary([n.astype(np.int32) for _, n in packed])],
                    ["block", "cells", "rows", "sizes", "counts"])
    return run


def _join(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in table.column(name)), kind)


def _shared_columns(shelves: int):
    def run(table: pa.Table) -> pa.Table:
        """Of one column block, the cells whose column has two rows or more, packed by shelf of rows."""
        cells, counts = _join(table, "cells", np.uint64), _join(table, "counts", np.int32)
        rows, sizes = (np.repeat(x, counts) for x in (_join(table, "rows", np.int64), _join(table, "sizes", np.int32)))
        order = np.lexsort((rows, cells))
        cells, rows, sizes = cells[order], rows[order], sizes[order]
        # Copies of a document in other batches are the same row.
        once = np.r_[True, (cells[1:] != cells[:-1]) | (rows[1:] != rows[:-1])]
        cells, rows, sizes = cells[once], rows[once], sizes[once]
        at = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        count = np.diff(np.r_[at, len(cells)])
        many = np.repeat(count > 1, count)
        cells, rows, sizes, count = cells[many], rows[many], sizes[many], np.repeat(count, count)[many]
        shelf = (rows.view(np.uint64) % np.uint64(shelves)).astype(np.int32)
        order = np.argsort(shelf, kind="stable")
        found, at = np.unique(shelf[order], return_index=True)
        cut = lambda x: binary(np.split(x[order], at[1:]) if len(at) else [])
        return pa.table({"shelf": found, "cells": cut(cells), "rows": cut(rows), "sizes": cut(sizes), "counts": cut(count)})
    return run


def _rarest(threshold: int):
    def run(table: pa.Table) -> pa.Table:
        """Rows that share enough columns, with the rarest of them: one of these is shared with any partner."""
        cells, rows, sizes, count = (_join(table, name, kind) for name, kind in (
            ("cells", np.int64), ("rows", np.int64), ("sizes", np.int32), ("counts", np.int64)))
        order = np.lexsort((cells, count, rows))
        cells, rows, sizes = cells[order], rows[order], sizes[order]
        at = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][:len(rows)])
        shared = np.diff(np.r_[at, len(rows)])
        spare = shared - _sure_shared(_least_overlap(sizes[at].astype(np.int64), threshold)) + 1
        first = np.arange(len(rows)) - np.repeat(at, shared) < np.repeat(spare, shared)
        return pa.table({"row": rows[first], "col": cells[first]})
    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of two blocks of rows: the product of one block with the other, transposed.

    Common columns are multiplied as dense slabs, the rest as lists of row pairs.
    """
    n, m = len(left), len(right)
    cells = np.concatenate([*left, *right])
    rows = np.repeat(np.arange(n + m, dtype=np.int32), [len(s) for s in (*left, *right)])
    order = np.argsort(cells, kind="stable")
    cells, rows = cells[order], rows[order]
    del order
    at = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][:len(cells)])
    ends = np.r_[at[1:], len(cells)]
    on_left = np.r_[0, np.cumsum(rows < n)]
    a = on_left[ends] - on_left[at]
    b = ends - at - a
    out = np.zeros(n * m, np.int64)
    light = np.flatnonzero((a > 0) & (b > 0) & (a * b <= DENSE_COLUMN ** 2))
    for part in np.array_split(light, 1 + int((a[light] * b[light]).sum()) // PAIRS_AT_ONCE):
        pairs = a[part] * b[part]
        k = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        width, start, left_rows = (np.repeat(x[part], pairs) for x in (b, at, a))
        out += np.bincount(rows[start + k // width].astype(np.int64) * m + rows[start + left_rows + k % width] - n, minlength=n * m)
    heavy = np.flatnonzero(a * b > DENSE_COLUMN ** 2)
    out = out.reshape(n, m)
    for part in np.array_split(heavy, len(heavy) // 2048 + 1):
        slab = np.zeros((n + m, len(part)), np.float32)
        size = ends[part] - at[part]
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        slab[rows[np.repeat(at[part], size) + k], np.repeat(np.arange(len(part)), size)] = 1
        out += (slab[:n] @ slab[n:].T).astype(np.int64)
    return out


def _linked(width: int, threshold: int):
    def run(table: pa.Table) -> pa.Table:
        """Multiply one tile; return each row with the smallest row that links tie it to inside the tile."""
        table = table.combine_chunks()
        block, tile_i, tile_j = (table.column(k).to_numpy() for k in ("block", "tile_i", "tile_j"))
        ids, sets = [], []
        for batch in table.select(["doc_id", "text"]).to_batches():
            for keys, data, offsets in text_slices(batch.column(0), batch.column(1)):
                ids.append(keys)
                sets += ngram_sets(data, offsets, width)
        ids = np.concatenate(ids)
        order = np.lexsort((ids, block))
        ids, sets, block = ids[order], [sets[k] for k in order], block[order]
        cut = int(np.searchsorted(block, block[0], "right")) if tile_i[0] != tile_j[0] else 0
        left, right = (sets[:cut], sets[cut:]) if cut else (sets, sets)
        if tile_i[0] != tile_j[0] and cut == len(sets):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        shared = overlaps(left, right)
        size = np.array([len(s) for s in sets])
        union = size[:len(left), None] + size[None, cut:] - shared
        i, j = np.nonzero(100 * shared >= threshold * union)
        j = j + cut
        labels = local_labels(len(ids), i[i != j], j[i != j])
        tied = np.flatnonzero(labels != np.arange(len(ids)))
        return pa.table({"a": ids[tied], "b": ids[labels[tied]]})
    return run


def jaccard_groups(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of word n-grams.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Words are separated by ASCII white space and compared with A-Z in
    lower case.  Texts of fewer than ``width`` words count as one n-gram; null,
    empty and blank texts have none and link with nothing.  Equal sets always
    link and are compared as one.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id of the group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = keep(texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, d1 long, d2 long"), "ngram-sets")
    rows = signed.where("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("row"))
    blocks = parts(signed.agg(F.sum("n_shingles")).first()[0], 2 * CELLS_PER_BLOCK)
    cells = "cells binary, rows binary, sizes binary, counts binary"
    shared = (texts.mapInArrow(_cells(width, threshold, blocks), f"block int, {cells}")
              .groupBy("block").applyInArrow(_shared_columns(blocks), f"shelf int, {cells}"))
    partners = keep(shared.groupBy("shelf").applyInArrow(_rarest(threshold), "row long, col long"), "ngram-partners")
    hubs = partners.groupBy("col").agg(F.min("row").alias("hub"))
    clusters = connected_components(partners.join(hubs, "col").select(F.col("row").alias("a"), F.col("hub").alias("b")))
    candidates = rows.join(clusters, F.col("d1") == F.col("node")).select(F.col("row").alias("doc_id"), "component")
    links = connected_components(_products(texts.join(candidates, "doc_id"), width, threshold))
    return (signed.join(rows, ["n_shingles", "d1", "d2"], "left").join(links.withColumnRenamed("node", "row"), "row", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "row", "doc_id").alias("component_id")))


def _products(texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """Links within each ``component`` of possible partners, reduced in each tile to one per row."""
    texts = keep(texts, "ngram-clusters")
    sizes = texts.groupBy("component").agg(F.count("*").alias("members"), F.sum(F.octet_length("text")).alias("bytes"))
    sizes = sizes.withColumn("blocks", blocks_for(("members", ROWS_PER_TILE), ("bytes", BYTES_PER_TILE)))
    # Small clusters share tiles; each large one has tiles of its own.
    small = (F.col("members") <= ROWS_PER_TILE // 8) & (F.col("bytes") <= BYTES_PER_TILE // 8)
    total = sizes.where(small).agg(F.sum("members"), F.sum("bytes")).first()
    shelves = max(parts(total[0], ROWS_PER_TILE // 2), parts(total[1], BYTES_PER_TILE // 2))
    shelf = F.when(small, -1 - F.pmod(F.xxhash64("component"), F.lit(shelves))).otherwise(F.col("component"))
    return (tiled(texts, sizes.select("component", "blocks", shelf.alias("shelf")), ["component"], "doc_id")
            .select("shelf", "tile_i", "tile_j", "block", "doc_id", "text")
            .groupBy("shelf", "tile_i", "tile_j").applyInArrow(_linked(width, threshold), "a long, b long"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return jaccard_groups(read_corpus(spark, source_dir), width=4, threshold=85)
