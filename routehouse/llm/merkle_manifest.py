"""A manifest that proves, row by row, that a corpus is what it was when the manifest was made.

Every row is a leaf of a hash tree; the leaves of each language form a tree in
order of doc_id, and the languages' trees form one above them, up to a single
root.  Nodes are stored as records from a digest to the digests some levels
below it.  A proof follows these records from the root down to a row and
gathers the digests beside its way, so anyone with the row and the proof can
work out the root without the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routehouse.llm.common import keep, parts

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10  # of the tree in one record, which so has up to 1,024 children
ROWS_PER_RANGE = 200_000
NODE = "tree string, place bigint, digest string"
WAY = f"{NODE}, subroot string, path array<string>"


@dataclass
class Manifest:
    """Leaves, records by how far they are above the leaves, the trees' roots, and the root of all."""

    leaves: DataFrame
    records: list[DataFrame]
    subroots: DataFrame
    top_records: list[DataFrame]
    root: str | None
    levels: int


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _above(nodes: list[str]) -> list[str]:
    return [_digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]


def _placed(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the nodes of each tree from 0 (``place``), and count them (``size``)."""
    ranges = parts(nodes.count(), ROWS_PER_RANGE)
    ranged = (nodes.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    ranged = keep(ranged, name)
    counts = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_count"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "_range", (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_count").over(Window.partitionBy("tree")).alias("size"))
    return (ranged.join(starts, ["tree", "_range"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_range", "_at", "_shift"))


def _fold(levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for size, nodes in zip(batch.column("size").to_pylist(), batch.column("children").to_pylist()):
                level = 0
                # The last record of a tree ends at its root; all others are equally high.
                while len(nodes) > 1 or size > 1 << levels and level < levels:
                    level, nodes = level + 1, _above(nodes)
                digests.append(nodes[0])
            size = pa.array([-(-s // (1 << levels)) for s in batch.column("size").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("place"), pa.array(digests, pa.string()), size,
                                              batch.column("children")], ["tree", "place", "digest", "size", "children"])
    return run


def _grown(nodes: DataFrame, levels: int, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (tree, place, digest, size): (records by height, roots)."""
    records = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        children = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        groups = (nodes.groupBy("tree", "size", F.shiftright("place", levels).alias("_place")).agg(children.alias("children"))
                  .withColumnRenamed("_place", "place"))
        grown = keep(groups.mapInArrow(_fold(levels), f"{NODE}, size bigint, children array<string>"), f"{name}-{len(records)}")
        # A tree that is finished already has one node, which stays as it is.
        records.append(grown.where("size(children) > 1 OR digest != children[0]").select("digest", "children").dropDuplicates(["digest"]))
        nodes = grown.drop("children")
        largest = -(-largest // (1 << levels))
    return records, nodes


def build_manifest(docs: DataFrame, received: Mapping[str, str] | None = None, levels: int = LEVELS) -> Manifest:
    """Build the tree over all rows of ``docs``.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, all of
    which may be null; rows may repeat, and each is a leaf of its own.  Rows of
    one doc_id are in order of their digests; null comes first among doc_ids and
    languages.  ``received`` names, for any of the fields, another column with the
    value that somebody received and wants to check; other columns are ignored.
    A record spans ``levels`` levels of the tree.
    """
    received = received or {}
    language = F.concat(F.lit("="), "lang")  # sorts and groups after the empty text, which stands for null
    leaves = keep(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(language, F.lit("")).alias("tree"),
                              leaf_digest([F.col(f) for f in FIELDS]).alias("digest"),
                              leaf_digest([F.col(received.get(f, f)) for f in FIELDS]).alias("received"),
                              F.monotonically_increasing_id().alias("_row")), "manifest-leaves")
    leaves = keep(_placed(leaves, ["doc_id", "digest", "_row"], "manifest-order").drop("_row"), "manifest-places")
    records, subroots = _grown(leaves.select("tree", "place", "digest", "size"), levels, "manifest-records")
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("below"), "digest")
    subroots = keep(_placed(trees, ["below"], "manifest-trees"), "manifest-subroots")
    top_records, top = _grown(subroots.select("tree", "place", "digest", "size"), levels, "manifest-top")
    found = top.first()
    return Manifest(leaves, records, subroots, top_records, found and found["digest"], levels)


def _levels(digest: str, children: list[str], most: int) -> list[list[str]]:
    """A record's nodes, level by level from its children to just below ``digest``."""
    levels, nodes = [], children
    while nodes != [digest]:
        if len(levels) == most:
            raise ValueError(f"the record of {digest} was altered")
        levels.append(nodes)
        nodes = _above(nodes)
    return levels


def _beside(levels: list[list[str]], at: int) -> list[str]:
    """The way up from a child: at each level the digest beside it, with * in place of the node itself."""
    way = []
    for nodes in levels:
        other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        way.append(f"{other}*" if at & 1 else f"*{other}")
        at >>= 1
    return way


def _step_down(most: int):
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("digest", pa.string()), ("subroot", pa.string()),
                        ("path", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            children = row.pop("children")
            if children is None:  # a tree that starts further down
                yield pa.RecordBatch.from_pylist([row], schema)
                continue
            levels = _levels(row["digest"], children, most)
            yield pa.RecordBatch.from_pylist(
                [row | {"place": (row["place"] << most) + k, "digest": child, "path": _beside(levels, k) + row["path"]}
                 for k, child in enumerate(children)], schema)
    return run


def _descended(ways: DataFrame, records: list[DataFrame], levels: int) -> DataFrame:
    for level in reversed(records):
        ways = (ways.join(level, "digest", "left").select("tree", "place", "digest", "subroot", "path", "children")
                .mapInArrow(_step_down(levels), WAY))
    return ways


def fold(node: str, path: list[str]) -> str:
    """The root that a leaf and the digests beside its way lead to."""
    for step in path:
        node = _digest(step.replace("*", node))
    return node


def _prove(most: int):
    schema = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("proof", pa.list_(pa.string())),
                        ("folded_root", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            levels = _levels(row["digest"], row["children"], most) if row["children"] else []
            out = []
            for leaf in row["asked"]:
                proof = _beside(levels, leaf["place"] % (1 << most)) + row["path"]
                out.append({"doc_id": leaf["doc_id"], "leaf": leaf["digest"], "subroot": row["subroot"], "proof": proof,
                            "folded_root": fold(leaf["received"], proof)})
            yield pa.RecordBatch.from_pylist(out, schema)
    return run


def prove_rows(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Prove rows of the manifest: all, or those ``leaves`` of it that are given.

    Returns for each ``doc_id``, ``leaf``, the roots ``subroot`` (of its language)
    and ``root``, ``proof`` (the way up: what is hashed at each level, with * for
    the node below), ``folded_root`` (where the received row leads by this way)
    and ``verified`` (whether that is the root).
    """
    leaves = manifest.leaves if leaves is None else leaves
    spark = leaves.sparkSession
    start = spark.createDataFrame([("", 0, manifest.root, None, [])] if manifest.root else [], WAY)
    trees = _descended(start, manifest.top_records, manifest.levels).select("place", "digest", "path").join(
        manifest.subroots.select("place", "below"), "place")
    ways = trees.select(F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("place"), "digest", F.col("digest").alias("subroot"), "path")
    # The last step down meets the rows themselves, a record's at a time.
    ways = _descended(ways, manifest.records[1:], manifest.levels)
    lowest = manifest.records[0] if manifest.records else spark.createDataFrame([], "digest string, children array<string>")
    asked = leaves.groupBy("tree", F.shiftright("place", manifest.levels).alias("place")).agg(
        F.collect_list(F.struct("place", "doc_id", "digest", "received")).alias("asked"))
    rows = (ways.join(asked, ["tree", "place"]).join(lowest, "digest", "left").select("digest", "subroot", "path", "asked", "children")
            .mapInArrow(_prove(manifest.levels), "doc_id bigint, leaf string, subroot string, proof array<string>, folded_root string"))
    return rows.select("doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"), "proof", "folded_root",
                       (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))
