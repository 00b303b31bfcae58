"""Find near-duplicate embeddings by random-hyperplane hashing, exact cosines and connected components.

Each of several tables cuts the space with its own random hyperplanes; the
signs of a vector's products with them name its bucket.  Vectors that share a
bucket in any table are compared exactly.  More vectors get more planes, so
buckets stay small, and as many tables as the wanted recall then needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.common import keep, parts, read_corpus
from routehouse.llm.components import connected_components, local_labels
from routehouse.llm.tiles import blocks_for, tiled

ROWS_PER_TILE = 1024


def plan_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """(planes, tables) that find a pair at exactly ``cosine`` with probability ``recall``."""
    planes = min(60, max(6, math.ceil(math.log2(max(1, vectors) / 16))))
    same = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _codes(planes: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            length = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            for dims in np.unique(length).tolist():
                mine = np.flatnonzero(length == dims)
                x = lists.take(pa.array(mine)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                normals = np.random.Generator(np.random.PCG64([seed, dims])).standard_normal((dims, tables * planes))
                bits = (x @ normals > 0).reshape(-1, tables, planes)
                codes = bits @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(mine)), pa.array(list(codes), pa.list_(pa.int64()))], ["vec_id", "codes"])
    return run


def _compared(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        """Exact cosines of one tile: links per vector, counting copies, and its smallest tied vector."""
        column = lambda name: table.column(name).to_numpy()
        order = np.lexsort((column("vec_id"), column("block")))
        table = table.take(pa.array(order)).combine_chunks()
        ids, copies, block, bucket = (column(k) for k in ("vec_id", "copies", "block", "bucket"))
        at, codes = column("tab"), np.array(table.column("codes").to_pylist(), np.int64)
        lists = table.column("embedding").to_pylist()
        width = max(map(len, lists))
        x = np.array([v + [0.0] * (width - len(v)) for v in lists], np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        norm = np.sqrt((x * x).sum(axis=1))
        cross = column("tile_i")[0] != column("tile_j")[0]
        i, j = np.nonzero((x @ x.T) / (norm[:, None] * norm) >= cosine)
        good = (i < j) & (bucket[i] == bucket[j]) & ((block[i] != block[j]) if cross else True)
        i, j = i[good], j[good]
        # A pair that shares several buckets counts in the first of them.
        first = (codes[i] == codes[j]).argmax(axis=1) == at[i]
        i, j = i[first], j[first]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        labels = local_labels(len(ids), i, j)
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some].astype(np.int64), "low": ids[labels[some]]})
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.995, seed: int = 7) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` and group them.

    ``vectors`` has ``vec_id`` (unique, not null), ``embedding`` (an array of
    numbers) and ``label``; other columns are ignored.  Vectors without a label,
    null or all-zero vectors, and vectors with null or non-finite numbers link
    with nothing; vectors of different lengths don't link.  Equal vectors are
    compared as one.  Every link reported is exact; a pair at the very limit is
    found with probability ``recall``, closer pairs more surely.  Returns
    ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id of the group) and ``kept``.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    fit = (F.col("label").isNotNull() & F.exists("embedding", lambda v: v != 0)
           & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), "label")
    classes = keep(rows.where(fit).groupBy("label", "embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
                   .select(F.col("class").alias("vec_id"), "copies", "label", "embedding"), "vector-classes")
    planes, tables = plan_tables(classes.count(), cosine, recall)
    codes = keep(classes.select("vec_id", "embedding")
                 .mapInArrow(_codes(planes, tables, seed), "vec_id long, codes array<long>"), "vector-codes")
    # Only the short codes travel to the buckets; vectors follow where a bucket has two or more.
    entries = (codes.select("vec_id", F.posexplode("codes").alias("tab", "code"))
               .join(classes.select("vec_id", "label", F.size("embedding").alias("dims")), "vec_id")
               .select("vec_id", "tab", F.xxhash64("label", "dims", "tab", "code").alias("bucket")))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shelves = parts(entries.count(), ROWS_PER_TILE // 2)
    shelf = (F.when(F.col("members") <= ROWS_PER_TILE // 8, -1 - F.pmod("bucket", F.lit(shelves)))
             .otherwise(F.shiftrightunsigned("bucket", 1)))
    tiles = tiled(entries, buckets.select("bucket", shelf.alias("shelf"), blocks_for(("members", ROWS_PER_TILE)).alias("blocks")),
                  ["bucket"], "vec_id")
    found = keep(tiles.join(classes.drop("label"), "vec_id").join(codes, "vec_id")
                 .groupBy("shelf", "tile_i", "tile_j").applyInArrow(_compared(cosine), "vec_id long, links long, low long"),
                 "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    known = (classes.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.98 under one label."""
    return similar_vectors(read_corpus(spark, source_dir, "embeddings"))
