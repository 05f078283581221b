"""Shape and class-balance reports.

All reports are aggregations with map-side partial combining, so a dominant
label or group value costs no more than any other: each task pre-aggregates
its rows before the shuffle, and the shuffled data is one row per group per
task. Shares are computed over the aggregated rows (one per group and label).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratiform.operators.split import SPLIT_COLUMN, SPLIT_NAMES


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def table_shape(df: DataFrame) -> DataFrame:
    """One row ``(n_rows, n_cols)``: every row counted, every column, label included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_cols")
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Share of each non-null label value, largest first (ties by label).

    Columns ``(label, n, share)``. Null labels count in neither numerator nor
    denominator; shares are unrounded and sum to 1.
    """
    counts = (
        df.where(_quoted(label).isNotNull())
        .groupBy(_quoted(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share")).orderBy(
        F.desc("n"), F.asc("label")
    )


def grouped_class_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    group_total: str = "n_group",
    total_includes_nulls: bool = True,
) -> DataFrame:
    """Class shares within each group.

    Columns: the group columns, ``label``, ``n``, ``share`` (``n`` over the
    group's rows with a non-null label) and ``group_total`` (all rows of the
    group, or only those with a label when ``total_includes_nulls`` is false).
    Groups are aggregated with partial combining, so one very large group
    does not land whole in one task.
    """
    keys = [_quoted(c).alias(c) for c in group_cols]
    counts = df.groupBy(*keys, _quoted(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group_cols)
    labelled = F.sum(F.when(F.col("label").isNotNull(), F.col("n"))).over(w)
    total = F.sum("n").over(w) if total_includes_nulls else labelled
    return (
        counts.select(
            *group_cols,
            "label",
            "n",
            (F.col("n") / labelled).alias("share"),
            total.alias(group_total),
        )
        .where(F.col("label").isNotNull())
        .orderBy(*group_cols, F.desc("n"), F.asc("label"))
    )


def split_order(split_col: Column) -> Column:
    """Sort key putting splits in the order train, val, test."""
    expr = F.when(split_col == SPLIT_NAMES[0], 0)
    for i, name in enumerate(SPLIT_NAMES[1:], start=1):
        expr = expr.when(split_col == name, i)
    return expr.otherwise(len(SPLIT_NAMES))


def split_report(labelled: DataFrame, label: str, split_col: str = SPLIT_COLUMN) -> DataFrame:
    """Size and class mix of each split.

    One row per split and label present in it: ``split``, ``label``, ``n``,
    ``share = n / n_rows``, ``n_rows`` (rows in the split) and ``n_cols``
    (the split's columns without the split column). Splits come in the order
    train, val, test; within a split by ``n`` descending, ties by label.
    """
    n_cols = len([c for c in labelled.columns if c != split_col])
    counts = labelled.groupBy(
        _quoted(split_col).alias("split"), _quoted(label).alias("label")
    ).agg(F.count(F.lit(1)).alias("n"))
    n_rows = F.sum("n").over(Window.partitionBy("split"))
    return (
        counts.select(
            "split",
            "label",
            "n",
            (F.col("n") / n_rows).alias("share"),
            n_rows.alias("n_rows"),
            F.lit(n_cols).cast("bigint").alias("n_cols"),
        )
        .orderBy(split_order(F.col("split")), F.desc("n"), F.asc("label"))
    )


def share_drift(labelled: DataFrame, label: str, split_col: str = SPLIT_COLUMN) -> DataFrame:
    """How far each split's class shares stray from the whole table's.

    One row per split and label value of the table: ``share_split`` (0 when
    the label is absent from the split), ``share_all`` and ``drift``.
    """
    counts = labelled.groupBy(
        _quoted(split_col).alias("split"), _quoted(label).alias("label")
    ).agg(F.count(F.lit(1)).alias("n"))
    # Every (split, label) pair: pivot the few splits into columns, then unpivot.
    wide = counts.groupBy("label").pivot("split", list(SPLIT_NAMES)).agg(F.sum("n"))
    wide = wide.fillna(0, subset=list(SPLIT_NAMES))
    long = wide.select(
        "label",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("split"), F.col(f"`{name}`").alias("n"))
                    for name in SPLIT_NAMES
                ]
            )
        ).alias("s"),
    ).select(F.col("s.split").alias("split"), "label", F.col("s.n").alias("n"))
    everything = Window.partitionBy()
    per_label = Window.partitionBy("label")
    per_split = Window.partitionBy("split")
    share_split = F.coalesce(F.try_divide(F.col("n"), F.sum("n").over(per_split)), F.lit(0.0))
    share_all = F.sum("n").over(per_label) / F.sum("n").over(everything)
    return (
        long.select(
            "split",
            "label",
            share_split.alias("share_split"),
            share_all.alias("share_all"),
        )
        .withColumn("drift", F.col("share_split") - F.col("share_all"))
        .orderBy(split_order(F.col("split")), "label")
    )


def label_share_by_period(
    df: DataFrame, time_col: str, label: str, positive=1, fmt: str = "yyyy-MM"
) -> DataFrame:
    """Share of positive labels per calendar period of ``time_col``.

    Columns ``(month, n, n_default, share)``; rows with a null label are left out.
    """
    period = F.date_format(_quoted(time_col), fmt)
    return (
        df.where(_quoted(label).isNotNull())
        .groupBy(period.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(_quoted(label) == F.lit(positive), True)).alias("n_default"),
        )
        .withColumn("share", F.col("n_default") / F.col("n"))
        .orderBy("month")
    )
