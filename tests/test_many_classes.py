"""Splits by labels with so many classes that their counts stay in Spark: same sets as with few."""

import random

import pytest

from stratiform.operators import split

ROWS = "label string, id long, size double"


def made_up_rows(seed: int) -> list[tuple]:
    """Many small classes of equal and unequal size, one large class, and many copies of one row."""
    draw = random.Random(seed)
    rows = [(f"c{i}", i * 100 + j, draw.choice([0.5, float("nan"), None])) for i in range(300) for j in range(draw.choice([8, 8, 9, 13]))]
    return [*rows, *(("large", -i, 1.0) for i in range(1500)), *[("large", 7, 2.0)] * 900]


@pytest.mark.parametrize("key", [None, "id"])
def test_same_sets_as_with_few_classes(spark, monkeypatch, key):
    df = spark.createDataFrame(made_up_rows(3), ROWS)
    jobs = [
        lambda: split.stratified_split(df, "label", key=key),
        lambda: split.stratified_holdout(df, "label", 0.3, seed=5, key=key),
        lambda: split.quota_frame(df, "label"),
    ]
    rows = lambda found: sorted(map(repr, map(tuple, found.collect())))
    few = [rows(job()) for job in jobs]
    monkeypatch.setattr(split, "BROADCAST_CLASSES", 5)
    assert [rows(job()) for job in jobs] == few


def test_same_refusals(spark, monkeypatch):
    monkeypatch.setattr(split, "BROADCAST_CLASSES", 1)
    for rows, reason in (
        ([("a", 1, 1.0)] * 9 + [("b", 1, 1.0)], "class 'b' has 1 row"),
        ([("a", 1, 1.0)] * 9 + [(None, 1, 1.0)] * 9, "null"),
        ([(f"c{i}", 1, 1.0) for i in range(9)] * 2, "cannot cover 9 classes"),
    ):
        with pytest.raises(ValueError, match=reason):
            split.stratified_split(spark.createDataFrame(rows, ROWS), "label")
