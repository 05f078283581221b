"""Consistency checks between tables.

Both checks first compare order-independent fingerprints: per column (or per
row), the count and two sums of independent 64-bit hashes of the values. That
is one narrow aggregation per side with no shuffle of the values. Only where
fingerprints differ is the exact multiset difference computed, by counting
each distinct value on both sides and joining the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.functions.ordering import row_digest

_FINGERPRINT_SALTS = ("fingerprint-a", "fingerprint-b")


def _value_text(c: Column) -> Column:
    """A value as exact text, with nulls as a marker no value can take."""
    return F.coalesce(F.concat(F.lit("v:"), c.cast("string")), F.lit("null"))


def _fingerprint_aggs(values: dict[str, Column]) -> list[Column]:
    aggs = []
    for name, value in values.items():
        aggs.append(F.count(F.lit(1)).alias(f"{name}__n"))
        for i, salt in enumerate(_FINGERPRINT_SALTS):
            h = F.xxhash64(F.lit(salt), value).cast("decimal(20,0)")
            aggs.append(F.sum(h).alias(f"{name}__h{i}"))
    return aggs


def fingerprints(df: DataFrame, values: dict[str, Column]) -> dict:
    """Per named value: (count, hash sum a, hash sum b), from one aggregation."""
    row = df.agg(*_fingerprint_aggs(values)).collect()[0]
    return {
        name: (row[f"{name}__n"], row[f"{name}__h0"], row[f"{name}__h1"]) for name in values
    }


def multiset_difference(source: DataFrame, output: DataFrame) -> DataFrame:
    """Compare two tables with the same columns as multisets of rows.

    One row ``(n_input, n_output, n_missing, n_extra, n_multi)``: input rows
    missing from the output, output rows not in the input, and surplus copies
    of input rows. Rows are identified by a 128-bit digest of all values,
    nulls equal to nulls.
    """
    cols = source.columns
    if sorted(output.columns) != sorted(cols):
        raise ValueError(f"column sets differ: {source.columns} vs {output.columns}")
    output = output.select(*[F.col(f"`{c}`") for c in cols])
    spark = source.sparkSession
    a_fp = fingerprints(source, {"row": row_digest(cols)})["row"]
    b_fp = fingerprints(output, {"row": row_digest(cols)})["row"]
    if a_fp == b_fp:
        return spark.createDataFrame(
            [(a_fp[0], b_fp[0], 0, 0, 0)],
            "n_input bigint, n_output bigint, n_missing bigint, n_extra bigint, n_multi bigint",
        )
    a = source.groupBy(row_digest(cols).alias("d")).agg(F.count(F.lit(1)).alias("a"))
    b = output.groupBy(row_digest(cols).alias("d")).agg(F.count(F.lit(1)).alias("b"))
    both = a.join(b, "d", "full_outer").select(
        F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b")
    )
    return both.agg(
        F.sum("a").cast("bigint").alias("n_input"),
        F.sum("b").cast("bigint").alias("n_output"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("n_missing"),
        F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0)).cast("bigint").alias("n_extra"),
        F.sum(F.when(F.col("a") > 0, F.greatest(F.col("b") - F.col("a"), F.lit(0))).otherwise(0))
        .cast("bigint")
        .alias("n_multi"),
    )


def _exact_column_differences(written: DataFrame, read: DataFrame, cols: Sequence[str]) -> DataFrame:
    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _value_text(F.col(f"`{c}`")).alias("value"))
                    for c in cols
                ]
            )
        )
        return (
            df.select(pairs.alias("p"))
            .groupBy("p.column_name", "p.value")
            .agg(F.count(F.lit(1)).alias(side))
        )

    both = long(written, "a").join(long(read, "b"), ["column_name", "value"], "full_outer")
    both = both.fillna(0, subset=["a", "b"])
    return both.groupBy("column_name").agg(
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("n_changed")
    )


def column_roundtrip_report(written: DataFrame, read: DataFrame) -> DataFrame:
    """Per column: rows written, rows read, and how many written values were not read back.

    ``n_changed`` is the size of the multiset difference written minus read.

    Nulls compare equal to nulls; values compare as exact text, so ``-0.0``
    and ``0.0`` or two timestamps a microsecond apart differ.
    """
    cols = written.columns
    spark = written.sparkSession
    w = fingerprints(written, {f"c{i}": _value_text(F.col(f"`{c}`")) for i, c in enumerate(cols)})
    r = fingerprints(read, {f"c{i}": _value_text(F.col(f"`{c}`")) for i, c in enumerate(cols)})
    differing = [c for i, c in enumerate(cols) if w[f"c{i}"] != r[f"c{i}"]]
    changed = {c: 0 for c in cols}
    if differing:
        exact = _exact_column_differences(written, read, differing).collect()
        changed.update({row["column_name"]: int(row["n_changed"]) for row in exact})
    rows = [(c, w[f"c{i}"][0], r[f"c{i}"][0], changed[c]) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "column_name string, n_written bigint, n_read bigint, n_changed bigint"
    )


def group_spread(labelled: DataFrame, group: Column, split_col: str = "split") -> DataFrame:
    """How many multi-row groups a split spreads over more than one set.

    One row: ``n_groups`` (groups with more than one row), ``n_group_rows``
    (their rows), ``n_spread_groups`` and ``n_spread_rows`` (those groups, and
    their rows, found in more than one set). Groups are aggregated with
    partial combining, so a very large group is pre-counted in every task.
    """
    s = F.col(f"`{split_col}`")
    groups = labelled.groupBy(group.alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.min(s).alias("lo"), F.max(s).alias("hi")
    )
    multi = groups.where(F.col("n") > 1)
    spread = F.col("lo") != F.col("hi")
    return multi.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_group_rows"),
        F.count(F.when(spread, True)).cast("bigint").alias("n_spread_groups"),
        F.coalesce(F.sum(F.when(spread, F.col("n"))), F.lit(0)).cast("bigint").alias("n_spread_rows"),
    )
