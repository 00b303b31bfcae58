"""Reading corpora, keeping intermediate tables, and packing Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from routehouse.session import job_folder

SPACE = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later stages then start from files that outlive a lost executor.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parts(amount: int | None, per_part: int) -> int:
    """How many parts of ``per_part`` hold ``amount``; at least one."""
    return max(1, math.ceil((amount or 0) / per_part))


def text_slices(ids: pa.Array, texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into runs of about ``limit`` bytes: (ids, UTF-8 bytes, offsets).

    A null text counts as empty.  A text longer than ``limit`` makes a run of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    keys = ids.to_numpy(zero_copy_only=False)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(keys):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        stop = min(stop, len(keys))
        yield keys[at:stop], data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at]
        at = stop


def binary(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())
