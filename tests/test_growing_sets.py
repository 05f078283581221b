"""Splits by group, and stored sets that grow by deliveries."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratiform.operators.grouped_split import grouped_split
from stratiform.operators.split import split_quotas_of
from stratiform.plans import loan_book
from stratiform.sources.split_store import add_delivery, stored_splits

RATIOS = {"train": 0.64, "val": 0.16, "test": 0.2}


@pytest.mark.parametrize("large", [(), (3000,), (300, 290, 280), (1,), (700, 300)])
def test_groups_stay_whole_and_sizes_fit(spark, large):
    draw = random.Random(len(large))
    sizes = [*large, *(draw.randint(1, 9) for _ in range(400))]
    rows = [(f"g{i}", i % 3) for i, n in enumerate(sizes) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, label int")
    found = grouped_split(df, "g").collect()
    assert Counter((r["g"], r["label"]) for r in found) == Counter(rows)
    assert len({(r["g"], r["split"]) for r in found}) == len(sizes)
    counts = Counter(r["split"] for r in found)
    assert all(abs(counts[s] - p * len(rows)) <= max(sizes) for s, p in RATIOS.items())
    again = grouped_split(df.repartition(5).orderBy("label"), "g", seed=42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_one_group_nothing_and_null_groups(spark):
    one = spark.createDataFrame([(7, 1)] * 5, "g long, label int")
    assert [r["split"] for r in grouped_split(one, "g").collect()] == ["train"] * 5
    assert grouped_split(one.limit(0), "g").count() == 0
    with pytest.raises(ValueError):
        grouped_split(one.union(spark.createDataFrame([(None, 1)], "g long, label int")), "g")


def test_a_dominant_applicant_does_not_distort_the_classes(spark, data_dir):
    loans = loan_book.applications(spark, str(data_dir / "sf0.001")).select("applicant_id", "loan_status")
    repaid = loans.limit(1).crossJoin(spark.range(3000)).select(F.lit(-1).cast("long").alias("applicant_id"), F.lit(0).cast("long").alias("loan_status"))
    found = grouped_split(loans.union(repaid), "applicant_id").where("loan_status = 1").groupBy("split").count().collect()
    defaults = sum(r["count"] for r in found)
    for r in found:
        p = RATIOS[r["split"]]
        assert abs(r["count"] - p * defaults) <= 6 * (p * (1 - p) * defaults) ** 0.5 + 5


def rows(spark, first, last):
    return spark.range(first, last).select("id", (F.col("id") % 5 == 0).cast("int").alias("status"), F.lit("z").alias("delivery"))


def test_deliveries_are_added_whole_and_never_move_rows(spark, tmp_path):
    path = str(tmp_path / "sets")
    add_delivery(rows(spark, 0, 100), path, "2023", "status")
    first = {r["id"]: r["split"] for r in stored_splits(spark, path).collect()}
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "sets").rglob("*.parquet")}
    add_delivery(rows(spark, 100, 160), path, "2024-01", "status")
    now = stored_splits(spark, path)
    assert now.columns == ["id", "status", "delivery", "split"]
    both = {r["id"]: r["split"] for r in now.collect()}
    assert len(both) == 160 and both.items() >= first.items()
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
    late = Counter((r["split"], r["status"]) for r in now.where("id >= 100").collect())
    for quota in split_quotas_of(rows(spark, 100, 160), "status"):
        assert [late[s, quota.label] for s in ("train", "val", "test")] == [quota.n_train, quota.n_val, quota.n_test]


def test_refused_and_stopped_deliveries_stay_invisible(spark, tmp_path):
    path = str(tmp_path / "sets")
    with pytest.raises(FileNotFoundError):
        stored_splits(spark, path)
    add_delivery(rows(spark, 0, 100), path, "a", "status")
    with pytest.raises(FileExistsError):
        add_delivery(rows(spark, 0, 100), path, "a", "status")
    one_class_too_small = rows(spark, 0, 100).where("status = 0 or id = 5")
    other_columns = rows(spark, 0, 100).drop("delivery")
    for bad in (one_class_too_small, other_columns, rows(spark, 0, 0)):
        with pytest.raises(ValueError):
            add_delivery(bad, path, "b", "status")
    # A delivery stopped before its commit: files without a commit file.
    rows(spark, 0, 9).withColumn("split", F.lit("train")).write.partitionBy("split").parquet(f"{path}/delivery=b.1")
    assert stored_splits(spark, path).count() == 100
    add_delivery(rows(spark, 100, 160), path, "b", "status")
    assert stored_splits(spark, path).count() == 160
