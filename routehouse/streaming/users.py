"""User name and login history kept current from user documents arriving in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehouse.operators.dedup import absent_rows
from routehouse.operators.history import versions_from_runs
from routehouse.operators.keys import id_month
from routehouse.sinks import append, rewrite_partitions, written
from routehouse.sources.records import user_documents, valid
from routehouse.streaming.common import file_stream, run_until_caught_up, stored

DOC_SCHEMA = "doc string"
HISTORY_COLUMNS = ("user_id", "user_name", "login", "startdate", "enddate")


def named_versions(docs: DataFrame) -> DataFrame:
    """Versions of the users in ``docs``, from their whole document history."""
    return versions_from_runs(docs, "user_id", ["user_name", "login"], "update_ts",
                              ["update_ts", "user_name", "login"])


def maintain_user_history(spark: SparkSession, landing: str, documents: str, history: str, checkpoint: str) -> None:
    """Keep the history identical to one built from all documents, whatever their arrival order.

    Each batch appends its new documents to a document store, then rebuilds the
    whole history of every user it touched.  Both tables are partitioned by the
    month in which a user was registered; a batch reads and rewrites only the
    months of its own users, in which other users' rows are carried over.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        docs = written(valid(user_documents(batch)).where(F.col("name").isNotNull() & F.col("login").isNotNull())
                       .select(F.col("object_id").alias("user_id"), F.col("name").alias("user_name"), "login", "update_ts")
                       .distinct().withColumn("id_month", id_month("user_id")), "arrived")
        users = written(docs.select("user_id", "id_month").distinct(), "users")
        months = [r[0] for r in users.select("id_month").distinct().collect()]
        if not months:
            return
        theirs = F.col("id_month").isin(months)
        old_docs = stored(spark, documents)
        append(docs if old_docs is None else absent_rows(docs, old_docs.where(theirs), docs.columns), documents, ["id_month"])
        all_docs = spark.read.parquet(documents).where(theirs).join(users.select("user_id"), "user_id", "left_semi")
        rows = named_versions(all_docs).withColumn("id_month", id_month("user_id")).select(*HISTORY_COLUMNS, "id_month")
        old = stored(spark, history)
        if old is not None:
            others = old.where(theirs).join(users.select("user_id"), "user_id", "left_anti")
            rows = rows.unionByName(others.select(*rows.columns))
        rewrite_partitions(rows, history, ["id_month"], [(m,) for m in months])

    run_until_caught_up(file_stream(spark, landing, DOC_SCHEMA), checkpoint, merge)
