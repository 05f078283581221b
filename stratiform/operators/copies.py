"""Exact copies of rows, handled as one row and a count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_TASK_ROW = 10_000


def number_copies(groups: DataFrame, count: Column, name: str) -> DataFrame:
    """Every row of ``groups`` repeated ``count`` times, with ``name`` numbering the copies from 0.

    The copies of a very frequent row are made by many tasks.
    """
    size = F.lit(COPIES_PER_TASK_ROW)
    blocks = groups.withColumn("__copies", count.cast("bigint")).where("__copies > 0")
    blocks = blocks.withColumn("__block", F.explode(F.sequence(F.lit(0), F.expr(f"(__copies - 1) div {COPIES_PER_TASK_ROW}"))))
    blocks = blocks.repartition(*groups.columns[:1], "__block")
    first = F.col("__block") * size
    last = F.least(first + size, F.col("__copies")) - 1
    return blocks.withColumn(name, F.explode(F.sequence(first, last))).drop("__copies", "__block")
