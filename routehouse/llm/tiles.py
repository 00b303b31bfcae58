"""Compare all rows of a group with each other without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blocks_for(*loads: tuple[str, int]) -> Column:
    """Blocks to cut a group into: one if each (column, limit) holds, else so many that two blocks fit."""
    fits, most = F.lit(True), F.lit(1.0)
    for column, limit in loads:
        fits &= F.col(column) <= limit
        most = F.greatest(most, F.col(column) * 2 / limit)
    return F.when(fits, 1).otherwise(F.ceil(most)).cast("int")


def tiled(df: DataFrame, groups: DataFrame, by: list[str], row: str) -> DataFrame:
    """Deal the rows of each group to tiles so that any two of them meet in one tile.

    ``groups`` has a row per group with its number of ``blocks``.  Rows are cut
    into that many blocks by a hash of ``row``, and each pair of blocks is a
    tile, so a tile stays small however large the group is.  Adds the row's own
    ``block`` and the tile's two blocks, ``tile_i`` <= ``tile_j``.
    """
    return (df.join(groups, by)
            .withColumn("block", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("tile_i", F.least("block", "_other")).withColumn("tile_j", F.greatest("block", "_other"))
            .drop("blocks", "_other"))
