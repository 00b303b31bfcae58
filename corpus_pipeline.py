"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, source_dir).  ``run`` writes every
stage's result to the shared folder and starts the next from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.common import keep, read_corpus
from routehouse.llm.cotraining import score_documents, train
from routehouse.llm.exact_dedup import content_groups
from routehouse.llm.jaccard_join import jaccard_groups
from routehouse.llm.mixing import mix_sources
from routehouse.llm.packing import pack_documents


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """Leave out the documents whose doc_id is in ``dropped``.

    The ids are written first, so Spark knows their size and sends a short list
    to the texts instead of shuffling the texts.
    """
    return docs.join(keep(dropped.select("doc_id"), name), "doc_id", "left_anti").select(*docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each doc_id: the longest text, of equally long ones the first by code point.

    Rows without a doc_id are left out, since nothing could refer to them.
    """
    repeated = keep(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "corpus-repeated-ids")
    if repeated.isEmpty():
        return docs
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    best = F.min(F.struct(-F.coalesce(F.length("text"), F.lit(-1)), "text", *others)).alias("_row")
    rows = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(best)
    kept = docs.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti")
    return kept.select(*docs.columns).union(rows.select(*[F.col(c if c == "doc_id" else f"_row.{c}").alias(c) for c in docs.columns]))


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are scored like others.  Of rows with one doc_id, the one
    with the longest text stays; rows without a doc_id are left out.
    """
    docs = _one_row_each(docs)
    rejected = score_documents(docs, train(docs, read_corpus(spark, source_dir, "labels"))).where("NOT kept")
    return _without(docs, rejected, "corpus-rejected")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of all documents with the same content.

    Null, empty and blank texts are the same content.  Repeated rows and rows
    without a doc_id are treated as in the first stage.
    """
    docs = _one_row_each(docs)
    return _without(docs, content_groups(docs).where("NOT kept"), "corpus-copies")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Null and empty texts are like no other and stay.  Repeated rows and rows
    without a doc_id are treated as in the first stage.
    """
    docs = _one_row_each(docs)
    return _without(docs, jaccard_groups(docs).where("doc_id != component_id"), "corpus-near-copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out whole documents as the mix takes their words.

    Texts without words are left out, as nothing is taken of them.  Repeated rows
    and rows without a doc_id are treated as in the first stage.
    """
    docs = _one_row_each(docs)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("_times")
    changed = keep(mix_sources(docs).select("doc_id", times).where("_times != 1"), "corpus-mix")
    taken = docs.join(changed, "doc_id", "left").withColumn("_times", F.coalesce("_times", F.lit(1))).where("_times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of tokens; null and empty texts are a lone separator, repeated rows are all packed."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; returns the pieces of the packed sequences."""
    docs = read_corpus(spark, source_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
