"""Splits that keep all rows of a group, such as an applicant, in one set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.functions.ordering import position_column
from stratiform.functions.prefix_sums import add_running_sums
from stratiform.operators.quotas import check_ratios
from stratiform.operators.split import SPLIT_COLUMN, check_key_values, check_split_input

BLOCK_DIGITS = 4
"""Leading hex digits of a group's position that make a block of groups: 65,536 blocks."""


def grouped_split(
    df: DataFrame, group: str, train: float = 0.64, val: float = 0.16, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """The input columns plus ``split``, the same for all rows with equal ``group``.

    Groups stand in a seeded random order; the first are test, the next validation and the rest train. A set's
    row count is off its share by no more than the largest group. Where one group is more than twice as large as
    any other it goes to the set with the largest ratio, and the other groups are divided by the ratios among
    themselves, so that it doesn't crowd them out of a set. Membership depends only on group sizes and seed.

    Only the group column is shuffled, one row per group; rows then compare their group's position with two
    limits. Null groups are refused. An empty table gives no rows.
    """
    check_ratios(train, val, test)
    check_split_input(df, group)
    check_key_values(df, group)
    place = position_column(df.schema.fields, seed, group)
    sizes = df.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.orderBy(F.desc("n"), "place").limit(2).collect()
    alone = largest[0]["place"] if largest and (len(largest) == 1 or largest[0]["n"] > 2 * largest[1]["n"]) else None
    others = sizes.where(F.lit(alone).isNull() | (F.col("place") != F.lit(alone)))
    total = others.agg(F.sum("n")).first()[0] or 0
    blocks = others.withColumn("block", F.substring("place", 1, BLOCK_DIGITS))
    queued = add_running_sums(blocks, [], "place", {"before": F.col("n")}, block_col="block")
    middle = F.col("before") + F.col("n") / 2
    first_from = lambda share: F.min(F.when(middle >= share * total, F.col("place")))
    limits = queued.agg(first_from(test).alias("val"), first_from(test + val).alias("train")).first()
    main = max((train, "train"), (val, "val"), (test, "test"))[1]
    before = lambda limit: F.lit(True) if limit is None else place < F.lit(limit)
    split = F.when(place.eqNullSafe(F.lit(alone)), main).when(before(limits["val"]), "test").when(before(limits["train"]), "val")
    return df.withColumn(SPLIT_COLUMN, split.otherwise("train"))
