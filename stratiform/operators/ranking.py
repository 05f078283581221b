"""How well a score ranks positives above negatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.functions.prefix_sums import add_running_sums

SCORE_BLOCKS = 4096
"""Ranges of scores from 0 to 1 that are summed apart."""


def score_distribution(scored: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Rows (by, score, positives, negatives, positives_below, negatives_below), one per distinct score.

    Positives are rows whose ``label`` is 1, negatives those where it is 0. The sums below a score are taken in
    ranges of scores, so no task has to sort all of them.
    """
    counts = scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    counts = counts.withColumn("range", F.floor(F.col("score") * SCORE_BLOCKS))
    sums = {"positives_below": F.col("positives"), "negatives_below": F.col("negatives")}
    return add_running_sums(counts, by, "score", sums, block_col="range").drop("range")


def area_under_roc(scored: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """``(by, auc)``: the chance that a positive scores above a negative, ties counting one half.

    Exact: equal to comparing every positive with every negative. Null where a group lacks either.
    """
    wins = F.col("positives").cast("double") * (F.col("negatives_below") + F.col("negatives") / 2)
    pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return score_distribution(scored, score, label, by).groupBy(*by).agg(F.try_divide(F.sum(wins), pairs).alias("auc"))
