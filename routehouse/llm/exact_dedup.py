"""Remove exact copies by sorting the corpus by content.

Texts are range-partitioned by their normalised content between splitters that
Spark samples, and sorted externally within each range, so equal texts become
neighbours and are recognised by comparing each text in full with the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.llm.common import SPACE, keep, read_corpus

HEAD = 64
# A beginning of texts that holds more than one such part of the corpus is spread over several tasks.
SHARES = 1000
ROW_BYTES = 64


def content_groups(docs: DataFrame) -> DataFrame:
    """For each document, the one that stays of all with the same content.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Two texts are equal when they are the same bytes without ASCII
    white space; null counts as empty, so null, empty and blank texts are
    copies of each other.  The longest original text stays, of equally long ones
    the smallest doc_id.  Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the content.

    A run is a stretch of equal neighbours in the sorted corpus.  Texts whose
    beginning takes up more than a thousandth of the corpus are dealt to several
    runs, which are then tied together by one row each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    content = texts.select("doc_id", F.length("text").alias("chars"), F.regexp_replace("text", f"{SPACE}+", "").alias("content"))
    # Splitters go through the driver, so they are drawn from the texts' beginnings.
    content = content.withColumn("head", F.substring("content", 1, HEAD))
    heads = keep(content.groupBy("head").agg(F.sum(F.octet_length("content") + ROW_BYTES).alias("bytes")), "content-heads")
    share = F.lit((heads.agg(F.sum("bytes")).first()[0] or 0) / SHARES)
    # Fewer than SHARES beginnings can be this common, so they may be sent to every task.
    common = heads.where(F.col("bytes") > share).select("head", F.ceil(F.col("bytes") / share).alias("cuts"))
    content = content.join(F.broadcast(common), "head", "left").withColumn("cut", F.coalesce(F.pmod(F.xxhash64("doc_id"), "cuts"), F.lit(0)))
    neighbours = Window.partitionBy("head", "content", "cut").orderBy(F.desc("chars"), "doc_id")
    rows = keep(content.repartitionByRange("head", "cut")
                .select("doc_id", "chars", F.sha2("content", 256).alias("text_sha256"), F.col("cuts").isNotNull().alias("divided"),
                        F.first("doc_id").over(neighbours).alias("run_id")), "content-runs")
    runs = rows.groupBy("run_id").agg(F.max("chars").alias("chars"), F.count("*").alias("size"),
                                      F.min(F.when(F.col("divided"), F.col("text_sha256"))).alias("content"))
    tied = Window.partitionBy(F.coalesce("content", F.col("run_id").cast("string")))
    groups = runs.select("run_id", F.first("run_id").over(tied.orderBy(F.desc("chars"), "run_id")).alias("keep_id"),
                         F.sum("size").over(tied).alias("group_size"))
    return rows.join(groups, "run_id").select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one's content, white space aside."""
    return content_groups(read_corpus(spark, source_dir))
