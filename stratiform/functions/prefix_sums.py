"""Running sums along an ordered sequence inside very large groups.

A running sum over ``partitionBy(group).orderBy(order)`` sends each group to
one task, which fails when one group (say, one huge file) holds a large part
of the data. Here the order is cut into fixed-size blocks: the running sum is
taken within each (group, block), block totals are summed per group over the
small table of blocks, and the block offsets are joined back on the same
(group, block) keys, so the data keeps one partitioning throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    values: dict[str, Column],
    block_col: str | None = None,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add, for each ``name -> value``, the sum of ``value`` over all earlier rows of the group.

    Rows are ordered by ``order_col`` (unique within the group). The sums are
    exclusive: the row's own value is not included. ``block_col`` names an
    existing block column (any value non-decreasing in the order); it is kept,
    so later steps grouped by (group, block) reuse the same partitioning.
    Without it, blocks are ``order_col // block_size``.
    """
    if block_col is None:
        blk = "__block"
        data = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))
    else:
        blk = block_col
        data = df
    keys = [*group_cols, blk]
    within = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    for name, value in values.items():
        data = data.withColumn(f"__v_{name}", value).withColumn(
            f"__in_{name}", F.coalesce(F.sum(f"__v_{name}").over(within), F.lit(0))
        )
    totals = data.groupBy(*keys).agg(
        *[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in values]
    )
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *[
            F.coalesce(F.sum(f"__t_{name}").over(before), F.lit(0)).alias(f"__off_{name}")
            for name in values
        ],
    )
    out = data.join(offsets, keys)
    for name in values:
        out = out.withColumn(name, F.col(f"__in_{name}") + F.col(f"__off_{name}"))
    helper = [f"__{p}_{name}" for name in values for p in ("v", "in", "off")]
    if block_col is None:
        helper.append(blk)
    return out.drop(*helper)
