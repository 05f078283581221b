"""Physical plans: no Python in the data path, no shuffle of the payload when assigning splits."""

import pytest

from stratiform.operators.split import stratified_split
from stratiform.plans import extracts, loan_book, shared_tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    shared_tables.orders_status_split,
    shared_tables.orders_status_split_report,
    shared_tables.lineitem_returnflag_split,
    loan_book.applications_by_branch,
    loan_book.applications_bernoulli_split,
    extracts.csv_row_audit,
    extracts.null_token_census_job,
    extracts.class_distribution_by_file,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_dir, job):
    text = plan_text(job(spark, str(data_dir / "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_split_assignment_does_not_shuffle_rows(spark, data_dir):
    orders = spark.read.parquet(str(data_dir / "sf0.01" / "orders.parquet"))
    plan = plan_text(stratified_split(orders, "o_orderstatus", key="o_orderkey"))
    assert "BroadcastHashJoin" in plan
    # Only the one-row-per-class cut table is exchanged (broadcast); data rows stay put.
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "Window" not in plan and "Sort " not in plan


def test_class_counts_read_only_the_label(spark, data_dir):
    from stratiform.operators.split import class_count_frame

    orders = spark.read.parquet(str(data_dir / "sf0.01" / "orders.parquet"))
    plan = plan_text(class_count_frame(orders, "o_orderstatus"))
    assert "ReadSchema: struct<o_orderstatus:string>" in plan
    assert "partial_count" in plan


def test_relaid_applications_have_more_files_the_larger_the_table(spark, tmp_path, monkeypatch):
    from stratiform.sources import scratch

    rows = "id AS application_id, id % 2 AS loan_status"
    spark.range(400).selectExpr(*rows.split(", ")).repartition(40).write.parquet(str(tmp_path / "credit_applications.parquet"))
    write, files = scratch.materialize, []
    monkeypatch.setattr(scratch, "materialize", lambda df, name: files.append(df.rdd.getNumPartitions()) or write(df, name))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        result = loan_book.split_stability_check(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(row) for row in result] == [(400, 0, True)]
    assert files[0] > 40
