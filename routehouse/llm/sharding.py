"""Deal a corpus into shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts stay together.  A
size-weighted sample of these keys gives splitters for ranges of about equal
bytes.  Running sizes over the ranges then cut the order into shards at exact byte
positions.  The few texts that are large against a shard, with all their copies,
are dealt first, largest to the emptiest shard, so none of them can sit on a cut.
Only a text whose copies don't fit one shard is split, into shards' full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.llm.common import keep, parts, read_corpus
from routehouse.llm.running import running_totals, shuffled

RECORD_BYTES = 16
LARGE = 50
SAMPLE_PER_RANGE = 64
ROWS_PER_RANGE = 50_000


def _splitters(rows: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Quantiles of a sample in which a record's chance is in proportion to its size."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), "doc_id"), 11) / float(1 << 53)
    sample = rows.where(draw < F.col("size") * (ranges * SAMPLE_PER_RANGE / max(total, 1))).select("key").toPandas()["key"]
    keys = np.sort(sample.to_numpy(np.int64))
    return keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys


def _ranged(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(range=np.searchsorted(splitters, frame["key"], "right"))
    return rows.mapInPandas(place, f"{', '.join(f'`{n}` {t}' for n, t in rows.dtypes)}, range long")


def _deal_large(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Shard of each size, given in falling order, and the bytes that each shard then holds."""
    heap = [(0, k) for k in range(shards)]
    chosen = []
    for size in sizes:
        held, shard = heapq.heappop(heap)
        chosen.append(shard)
        heapq.heappush(heap, (held + size, shard))
    return chosen, [held for _, held in sorted((k, held) for held, k in heap)]


def _room(held: list[int], total: int) -> list[float]:
    """Bytes each shard still takes so that all reach one level, as far as they can."""
    level, rest = 0.0, sorted(held)
    for k in range(len(rest), 0, -1):
        level = (total + sum(rest[:k])) / k
        if level >= rest[k - 1]:
            break
    return [max(0.0, level - h) for h in held]


def shard_by_size(docs: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard and a slot, shard sizes being nearly equal.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  A record weighs its UTF-8 bytes (null: none) plus 16.  Equal texts
    share a shard unless together they exceed an even share of the bytes.  Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which counts from
    0 without gaps in each shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-records")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    limit = max(1, total // (shards * LARGE))
    # Fewer than shards * LARGE texts can be this large with their copies, whatever the corpus.
    large = (rows.groupBy("key", "size").agg(F.count("*").alias("copies")).where(F.col("size") * F.col("copies") > limit)
             .orderBy("key", "size").collect())
    pieces = []
    for key, size, copies in large:
        each = max(1, total // shards // size)
        pieces += [(key, size, each, at // each, min(each, copies - at)) for at in range(0, copies, each)]
    pieces.sort(key=lambda p: -p[1] * p[4])
    chosen, held = _deal_large([p[1] * p[4] for p in pieces], shards)
    seen = [0] * shards
    dealt = []
    for (key, size, each, piece, copies), shard in zip(pieces, chosen):
        dealt.append((key, size, each, piece, shard, seen[shard]))
        seen[shard] += copies
    deal = F.broadcast(docs.sparkSession.createDataFrame(dealt, "key long, size long, _each long, _piece long, shard int, _slot long"))
    heavy = deal.where("_piece = 0").select("key", "size", "_each")
    copies = running_totals(rows.join(F.broadcast(heavy), ["key", "size"]).withColumn("_order", shuffled("doc_id")), ["key", "size"], "_order", ["doc_id"],
                            "size", sum(r["copies"] for r in large))
    dealt_rows = (copies.withColumn("_piece", F.expr("place div _each")).join(deal.drop("_each"), ["key", "size", "_piece"])
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("place") % F.col("_each")).alias("slot")))
    small = rows.join(F.broadcast(heavy), ["key", "size"], "left_anti")
    left = total - sum(held)
    cuts = np.cumsum(_room(held, left))[:-1].tolist()

    ranges = max(4 * shards, parts(count, ROWS_PER_RANGE))
    ranged = keep(_ranged(small, _splitters(small, ranges, left)), "shard-ranges")
    whole, inside = Window.partitionBy("range", "key"), Window.partitionBy("range").orderBy("key", "doc_id")
    running = (ranged.withColumn("_row", F.row_number().over(inside) - 1)
               .withColumn("_in", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
               .withColumn("_middle", F.min("_in").over(whole) + F.sum("size").over(whole) / 2))
    order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("range").agg(F.sum("size").alias("_sum"), F.count("*").alias("_count"))
              .select("range", F.coalesce(F.sum("_sum").over(order), F.lit(0)).alias("_from"),
                      F.coalesce(F.sum("_count").over(order), F.lit(0)).alias("_first")))
    middle = F.col("_from") + F.col("_middle")
    shard = sum((F.when(middle > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = keep(running.join(starts, "range")
                  .select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), (F.col("_row") + F.col("_first")).alias("_place")),
                  "shard-places")
    first = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    taken = F.element_at(F.array(*map(F.lit, seen)), F.col("shard") + 1)
    slots = placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard",
                                               (F.col("_place") - F.col("_start") + taken).cast("long").alias("slot"))
    return slots.union(dealt_rows)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_by_size(read_corpus(spark, source_dir), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
