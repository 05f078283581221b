"""Exact stratified splits: fixtures, properties and refused inputs."""

import pytest
from pyspark.sql import functions as F

from stratiform.operators.split import (
    bernoulli_split,
    split_quotas_of,
    split_views,
    stratified_holdout,
    stratified_split,
)


@pytest.fixture(scope="module")
def tiny_loans(spark):
    rows = [
        (i, None if i % 7 == 0 else i * 100.5, "A" if i % 2 else "B", 1 if i % 5 == 0 else 0)
        for i in range(1, 26)
    ]
    return spark.createDataFrame(rows, "id bigint, amount double, grade string, loan_status bigint")


def members(df, name, key="id"):
    return sorted(r[key] for r in df.where(F.col("split") == name).collect())


def counts(df, label):
    return sorted(
        (r["split"], r[label], r["count"]) for r in df.groupBy("split", label).count().collect()
    )


def test_keyed_membership_fixture(tiny_loans):
    out = stratified_split(tiny_loans, "loan_status", key="id")
    assert members(out, "test") == [3, 5, 6, 8, 19]
    assert members(out, "val") == [1, 7, 15, 24]
    assert out.count() == 25
    assert out.columns == tiny_loans.columns + ["split"]


def test_keyless_duplicates_exact_sizes(tiny_loans):
    dupes = tiny_loans.select("grade", "loan_status")
    seen = set()
    for parts in (1, 3, 7):
        out = stratified_split(dupes.repartition(parts), "loan_status")
        sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert sizes == {"train": 16, "val": 4, "test": 5}
        seen.add(tuple(counts(out, "loan_status")) + tuple(
            sorted((r["split"], r["grade"], r["count"]) for r in out.groupBy("split", "grade").count().collect())
        ))
    assert len(seen) == 1, "assignment must not depend on partitioning"


def test_refinement_path_matches_direct_ranking(spark, data_dir):
    orders = spark.read.parquet(str(data_dir / "sf0.01" / "orders.parquet"))
    direct = stratified_split(orders, "o_orderstatus", key="o_orderkey")
    refined = stratified_split(orders, "o_orderstatus", key="o_orderkey", exact_rows=50)
    a = direct.select("o_orderkey", "split").exceptAll(refined.select("o_orderkey", "split"))
    assert a.count() == 0


def test_keyless_refinement_with_hot_copies(spark):
    # One row repeated 300 times next to distinct rows: copies straddle the cuts.
    rows = [(0, "hot")] * 300 + [(i, "x") for i in range(1, 201)] + [(i, "y") for i in range(1, 101)]
    df = spark.createDataFrame(rows, "v bigint, label string")
    out = stratified_split(df.repartition(5), "label", exact_rows=10)
    got = dict(((r["split"], r["label"]), r["count"]) for r in out.groupBy("split", "label").count().collect())
    # classes: hot 300, x 200, y 100 (n=600): test 60/40/20, val 48/32/16
    assert got[("test", "hot")] == 60 and got[("val", "hot")] == 48 and got[("train", "hot")] == 192
    assert got[("test", "x")] == 40 and got[("val", "x")] == 32
    assert out.count() == 600


def test_keyed_split_equals_two_holdouts(spark, data_dir):
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    split = stratified_split(labels, "toxic", key="doc_id")
    first = stratified_holdout(labels, "toxic", fraction=0.2, key="doc_id")
    assert members(split, "test", "doc_id") == members(first, "test", "doc_id")
    rest = first.where("split = 'train'").drop("split")
    second = stratified_holdout(rest, "toxic", fraction=0.16 / 0.8, key="doc_id")
    assert members(split, "val", "doc_id") == members(second, "test", "doc_id")


def test_new_seed_changes_rows_not_counts(tiny_loans):
    a = stratified_split(tiny_loans, "loan_status", key="id", seed=42)
    b = stratified_split(tiny_loans, "loan_status", key="id", seed=7)
    assert counts(a, "loan_status") == counts(b, "loan_status")
    assert members(a, "test") != members(b, "test")


def test_payload_passes_through(spark, data_dir):
    emb = spark.read.parquet(str(data_dir / "sf0.001" / "embeddings.parquet"))
    out = stratified_split(emb, "label", key="vec_id")
    assert out.drop("split").exceptAll(emb).count() == 0
    assert emb.exceptAll(out.drop("split")).count() == 0


def test_views_reassemble(tiny_loans):
    train, val, test = split_views(stratified_split(tiny_loans, "loan_status", key="id"))
    assert train.unionByName(val).unionByName(test).exceptAll(tiny_loans).count() == 0
    assert (train.count(), val.count(), test.count()) == (16, 4, 5)


@pytest.mark.parametrize(
    "make",
    [
        lambda df: stratified_split(df, "missing"),
        lambda df: stratified_split(df.withColumn("split", F.lit("x")), "loan_status"),
        lambda df: stratified_split(df.withColumn("loan_status", F.when(F.col("id") == 3, None).otherwise(F.col("loan_status"))), "loan_status"),
        lambda df: stratified_split(df.where("id > 100"), "loan_status"),
        lambda df: stratified_split(df, "loan_status", train=0.6, val=0.2, test=0.1),
        lambda df: stratified_split(df.withColumn("loan_status", (F.col("id") == 1).cast("int")), "loan_status"),
        lambda df: stratified_holdout(df, "loan_status", fraction=1.0),
    ],
)
def test_refused_inputs(tiny_loans, make):
    with pytest.raises(ValueError):
        make(tiny_loans)


def test_nan_label_refused(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (1.0,), (2.0,), (2.0,)] * 3, "label double")
    with pytest.raises(ValueError):
        stratified_split(df, "label")


def test_bernoulli_split_is_stable(spark, data_dir):
    apps = spark.read.parquet(str(data_dir / "sf0.01" / "credit_applications.parquet"))
    a = bernoulli_split(apps)
    b = bernoulli_split(apps.repartition(3))
    assert a.exceptAll(b).count() == 0 and a.count() == apps.count()
    for row in a.groupBy("loan_status", "split").count().collect():
        m = apps.where(F.col("loan_status") == row["loan_status"]).count()
        p = {"train": 0.64, "val": 0.16, "test": 0.2}[row["split"]]
        assert abs(row["count"] - p * m) <= 4 * (m * p * (1 - p)) ** 0.5 + 2


def test_rows_that_share_a_key_are_all_kept(spark):
    rows = spark.range(40_000).selectExpr("id % 5 as k", "cast(id % 4 = 0 as int) as y", "id as payload")
    done = stratified_split(rows.repartition("k"), "y", key="k")
    counts = {(r["y"], r["split"]): r["count"] for r in done.groupBy("y", "split").count().collect()}
    assert counts == {(0, "train"): 19200, (0, "val"): 4800, (0, "test"): 6000,
                      (1, "train"): 6400, (1, "val"): 1600, (1, "test"): 2000}
    assert done.select("payload").distinct().count() == 40_000


def test_copies_of_a_row_are_split_exactly(spark):
    rows = spark.range(30_000).selectExpr("1 as a", "map('x', 1) as m", "cast(id % 3 = 0 as int) as y")
    done = stratified_split(rows, "y")
    assert {r["split"]: r["count"] for r in done.groupBy("split").count().collect()} == {"train": 19200, "val": 4800, "test": 6000}


def test_null_keys_are_refused(spark):
    rows = spark.range(100).selectExpr("if(id < 3, null, id) as k", "cast(id % 2 as int) as y")
    with pytest.raises(ValueError, match="null"):
        stratified_split(rows, "y", key="k")


def test_many_classes(spark):
    rows = spark.range(1_500_000).selectExpr("id % 150000 as y", "id")
    sizes = split_quotas_of(rows, "y")
    assert len(sizes) == 150_000 and sum(q.n_test for q in sizes) == 300_000


def test_bernoulli_copies_draw_for_themselves(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, -1, id) as a")
    parts = {r["split"]: r["count"] for r in bernoulli_split(rows).groupBy("split").count().collect()}
    assert abs(parts["train"] - 12800) <= 274 and sum(parts.values()) == 20_000


def test_random_split_keeps_every_rows_own_values(spark):
    rows = [(i % 2, x) for i in range(50) for x in (0.0, -0.0, float("nan"), None)]
    found = bernoulli_split(spark.createDataFrame(rows, "label int, x double"))
    assert sorted((r["label"], str(r["x"])) for r in found.collect()) == sorted((a, str(b)) for a, b in rows)
