"""Writers: append, replace partitions, and replace a whole table only once complete."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routehouse.session import job_folder

GENERATION_TIME = "%Y%m%d%H%M%S"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a folder of its own and read it back.

    Later steps then start from files, which outlive lost executors and whose
    size Spark knows when it plans a join.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows (no conflict handling; callers anti-join against the target first)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def rewrite_partitions(rows: DataFrame, path: str, partition_by: Sequence[str], touched: Sequence[tuple]) -> None:
    """Make ``rows`` the whole contents of the partitions ``touched`` (values in order of ``partition_by``).

    The rows are complete before any stored file is replaced, so they may come from
    the table itself.  A partition for which there are no rows any more is left empty.
    """
    rows = written(rows, "rewritten")
    overwrite_partitions(rows.hint("rebalance", *partition_by), path, partition_by)
    filled = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
    for values in set(map(tuple, touched)) - filled:
        folder = "/".join(f"{c}={v}" for c, v in zip(partition_by, values))
        overwrite(rows.drop(*partition_by).limit(0), f"{path}/{folder}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not publish {src} as {dst}")


def generations(spark: SparkSession, table: str) -> list[int]:
    """Published, complete generations of a replaced-as-a-whole table, oldest first."""
    gens = []
    for name in list_dirs(spark, table):
        if name.startswith("gen=") and is_complete(spark, f"{table}/{name}"):
            gens.append(int(name[4:]))
    return sorted(gens)


def current_path(spark: SparkSession, table: str) -> str | None:
    gens = generations(spark, table)
    return f"{table}/gen={gens[-1]:06d}" if gens else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest published generation of ``table``, or None before the first publish."""
    path = current_path(spark, table)
    return spark.read.parquet(path) if path else None


def replace_table(spark: SparkSession, df: DataFrame, table: str, allow_empty: bool = True, gen: int | None = None) -> str:
    """Write ``df`` as a new generation and publish it only once it is complete.

    The rows are written under a hidden name first; a failed write, or an empty
    result when ``allow_empty`` is false, leaves the previous generation as the
    published contents.  ``gen`` numbers the generation; it must be greater than
    all published ones.
    """
    gens = generations(spark, table)
    gen = gen or (gens[-1] + 1 if gens else 1)
    if gens and gen <= gens[-1]:
        raise ValueError(f"{table} has newer contents than generation {gen}")
    final = f"{table}/gen={gen:06d}"
    staging = f"{table}/_writing-gen={gen:06d}"
    df.write.mode("overwrite").parquet(staging)
    if not allow_empty and spark.read.parquet(staging).limit(1).count() == 0:
        raise ValueError(f"refusing to publish an empty snapshot to {table}")
    _rename(spark, staging, final)
    return final


class TimedSnapshots:
    """A table replaced as a whole at given times; the contents before the last refresh stay readable.

    Generations are numbered by their time, so a reader can ask for the contents
    as of any time still kept.  A refresh removes what is older than the previous
    contents, but only generations that this object published itself.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self._published: list[str] = []

    def latest(self) -> datetime | None:
        """The time of the last refresh."""
        gens = generations(self.spark, self.table)
        return datetime.strptime(str(gens[-1]), GENERATION_TIME) if gens else None

    def read(self, as_of: datetime | None = None) -> DataFrame | None:
        """The contents as of a time, by default the newest; None if there are none (any more)."""
        gens = [g for g in generations(self.spark, self.table) if as_of is None or g <= int(as_of.strftime(GENERATION_TIME))]
        return self.spark.read.parquet(f"{self.table}/gen={gens[-1]:06d}") if gens else None

    def refresh(self, rows: DataFrame, as_of: datetime) -> None:
        """Publish ``rows`` as the contents from ``as_of`` on; an empty snapshot is refused."""
        self._published.append(replace_table(self.spark, rows, self.table, allow_empty=False, gen=int(as_of.strftime(GENERATION_TIME))))
        for path in self._published[:-2]:
            fs, folder = _fs(self.spark, path)
            fs.delete(folder, True)
        self._published = self._published[-2:]
