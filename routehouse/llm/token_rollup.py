"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are additive, so a changed corpus needs no recount: every batch of
changes adds what came in and takes away what went out.  A batch is stored as
its own few rows of net changes under its name.  Committing the same batch again
replaces those rows, so a repeated or broken-off commit never counts twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.llm.tokens import byte_bpe, token_ids, tokenizer_folder

VOCABULARY = "byte_bpe_50k"
KEYS = ["source", "lang", "tokenizer"]
COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"
CHANGES = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str = VOCABULARY, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each whole text; a null text has none.  Columns besides doc_id, text, source and lang are ignored."""
    folder = tokenizer_folder(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(folder, vocabulary)
        for batch in batches:
            counts = pa.array([len(token_ids(encoding, text.as_py())) for text in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([vocabulary] * len(counts), pa.string()), counts],
                                             ["doc_id", *KEYS, "tokens"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"), "text").mapInArrow(run, COUNTS)


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes that turn the counts of ``before`` into those of ``after``, one row with a sign for each document.

    New documents count +1 and their tokens, deleted ones -1 and minus their
    tokens, and revised or moved ones both; what stays the same cancels out.
    """
    signed = [counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
              for counts, sign in ((before, -1), (after, 1)) if counts is not None]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


class TokenRollup:
    """Additive totals in one folder, a subfolder for each committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store a batch's net changes.  The same batch again replaces itself."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        net = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        net.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batch={batch}")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups that emptied are gone."""
        return (self.spark.read.schema(CHANGES).parquet(self.folder).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 OR tokens != 0"))
