"""Range joins against small interval tables, such as the courier payout bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(df: DataFrame, bands: DataFrame, value: str, low: str, high: str) -> DataFrame:
    """Left-join each row to the band with ``low <= value < high``.

    ``bands`` is a handful of rows fixed by the business (never data-sized), so
    it is broadcast and the join runs as a nested loop on each executor.
    """
    cond = (F.col(value) >= F.col(low)) & (F.col(value) < F.col(high))
    return df.join(F.broadcast(bands), cond, "left")
