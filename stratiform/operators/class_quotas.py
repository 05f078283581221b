"""Exact stratified sets for labels with very many classes, whose counts and quotas stay in Spark.

Same quotas and same rows as the functions in :mod:`stratiform.operators.quotas` and
:mod:`stratiform.operators.split` give, which hold one number per class on Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratiform.functions.prefix_sums import add_running_sums
from stratiform.sources.scratch import materialize


def add_places(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 0 in ``order``, which must tell them apart, by ranges of equal size."""
    ranges = materialize(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    before = F.sum("count").over(Window.orderBy("__range")) - F.col("count")
    sizes = ranges.groupBy("__range").count().select("__range", before.alias("__first"))
    inside = F.row_number().over(Window.partitionBy("__range").orderBy(*order)) - 1
    placed = ranges.withColumn("__inside", inside).join(F.broadcast(sizes), "__range")
    return placed.withColumn(name, F.col("__first") + F.col("__inside")).drop("__range", "__first", "__inside")


def with_held(counts: DataFrame, size: str, fraction: float, held: str, stage: str) -> DataFrame:
    """Add to each class (``label`` and its ``size``) how many of its rows are held out of all rows.

    The rule is that of :func:`stratiform.operators.quotas.holdout_quotas`, and so are the errors.
    """
    facts = counts.agg(F.sum(size).alias("n"), F.count("*").alias("classes"), F.min(F.struct(size, "label")).alias("least")).first()
    total, classes = facts["n"] or 0, facts["classes"]
    if not total:
        raise ValueError(f"{stage}: no rows to split")
    if facts["least"][size] < 2:
        raise ValueError(f"{stage}: class {facts['least']['label']!r} has {facts['least'][size]} row(s); every class needs at least 2")
    out = math.ceil(float(fraction) * total)
    kept = total - out
    if kept < classes or out < classes:
        raise ValueError(f"{stage}: {kept} kept and {out} held rows cannot cover {classes} classes")
    share = F.col(size).cast("decimal(19,0)") * F.lit(Decimal(kept)).cast("decimal(18,0)")
    whole = F.lit(Decimal(total)).cast("decimal(18,0)")
    rows = counts.withColumn("__share", share).withColumn("__rest", F.col("__share") % whole)
    rows = rows.withColumn("__kept", ((F.col("__share") - F.col("__rest")) / whole).cast("long"))
    rows = add_places(rows, [F.col("__rest").desc(), F.col("label")], "__place")
    leftover = kept - rows.agg(F.sum("__kept")).first()[0]
    kept_rows = F.col("__kept") + (F.col("__place") < leftover).cast("long")
    return rows.withColumn(held, F.col(size) - kept_rows).drop("__share", "__rest", "__kept", "__place")


def assign_by_class_table(
    df: DataFrame, label: str, quotas: DataFrame, sets: Sequence[tuple[str, str]], default: str, position: Column, content: Column, name: str
) -> DataFrame:
    """Label rows by their rank in the order of their class, from quotas in a table with one row per class.

    ``sets`` gives each set's name and its column in ``quotas``; rows after them all get ``default``. Rows are
    ordered by ``position``, then ``content``. A class is ranked in blocks of positions, by many tasks.
    """
    columns = [F.col(f"`{column}`") for column in df.columns]
    rows = df.select(F.struct(*columns).alias("row"), F.col(f"`{label}`").alias("label"), position.alias("position"), content.alias("content"))
    rows = materialize(rows.withColumn("order", F.struct("position", "content", F.monotonically_increasing_id().alias("id"))), "positions")
    rows = rows.withColumn("block", F.substring("position", 1, 3))
    rows = add_running_sums(rows, ["label"], "order", {"rank": F.lit(1)}, block_col="block").join(quotas, "label")
    chosen, end = F.lit(default), sum(F.col(column) for _, column in sets)
    for set_name, column in reversed(sets):
        chosen = F.when(F.col("rank") < end, F.lit(set_name)).otherwise(chosen)
        end = end - F.col(column)
    return rows.select(*(F.col("row").getField(column).alias(column) for column in df.columns), chosen.alias(name))
