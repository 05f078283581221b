"""Jobs over the typed loan-application table (``credit_applications``).

Each job takes the Spark session and the folder holding the tables, reads
what it needs and returns a DataFrame; nothing is collected apart from the
small per-class counts the exact splits need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.operators import profile
from stratiform.operators.grouped_split import grouped_split
from stratiform.operators.split import (
    bernoulli_split,
    quota_frame,
    stratified_holdout,
    stratified_split,
)
from stratiform.plans.prepare import Prepared, prepare_dataset
from stratiform.sources.tables import read_table

APPLICATIONS = "credit_applications"
LABEL = "loan_status"
RATIOS = {"train": 0.64, "val": 0.16, "test": 0.2}
SEED = 42


def applications(spark: SparkSession, folder: str) -> DataFrame:
    """The loan applications table."""
    return read_table(spark, folder, APPLICATIONS)


def applications_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every application labelled train / val / test, 64/16/20 on ``loan_status``, seed 42.

    There is no key: repeated records are separate rows and may fall in
    different sets.
    """
    return stratified_split(applications(spark, folder), LABEL, seed=SEED, **RATIOS)


def applications_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the applications table."""
    return profile.table_shape(applications(spark, folder))


def applications_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each ``loan_status`` value, largest first: the class imbalance."""
    return profile.class_distribution(applications(spark, folder), LABEL)


def applications_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded, exact 20% stratified test holdout of the applications."""
    return stratified_holdout(applications(spark, folder), LABEL, fraction=0.2, seed=SEED)


def applications_split_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class train, validation and test counts the 64/16/20 split must produce."""
    return quota_frame(applications(spark, folder), LABEL, **RATIOS)


def applications_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size and class mix of each set of the 64/16/20 split."""
    return profile.split_report(applications_split(spark, folder), LABEL)


def applications_share_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each set's class shares stray from the whole table's."""
    return profile.share_drift(applications_split(spark, folder), LABEL)


def applications_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares per originating branch, the very large online branch included."""
    return profile.grouped_class_distribution(
        applications(spark, folder), ["branch_code"], LABEL, group_total="n_branch"
    )


def applications_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Default share per calendar month of application."""
    return profile.label_share_by_period(applications(spark, folder), "applied_at", LABEL, positive=1)


def applications_bernoulli_split(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 64/16/20 split by one seeded draw per row, without class quotas."""
    return bernoulli_split(applications(spark, folder), seed=SEED, **RATIOS)


def applications_sampled_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares estimated from a seeded 1% sample instead of a full count."""
    sample = applications(spark, folder).select(LABEL).sample(0.01, seed=SEED)
    dist = profile.class_distribution(sample, LABEL)
    return dist.select("label", F.col("n").alias("n_sample"), "share")


def split_reassembly_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the input with the union of its three splits as multisets of rows."""
    from stratiform.plans.checks import multiset_difference

    source = applications(spark, folder)
    rebuilt = applications_split(spark, folder).drop("split")
    return multiset_difference(source, rebuilt)


def prepared_loan_book(spark: SparkSession, folder: str) -> Prepared:
    """The applications split 64/16/20 on ``loan_status``, ready for writing, and the sets' report."""
    return prepare_dataset(applications(spark, folder), LABEL, seed=SEED, **RATIOS)


def prepare_loan_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and class shares of each set of :func:`prepared_loan_book`."""
    return prepared_loan_book(spark, folder).report


def write_loan_splits(
    spark: SparkSession, folder: str, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Persist the 64/16/20 split as ``split=train|val|test`` folders and read it back.

    Ratios and classes are validated before anything is written, and existing
    output is never replaced unless ``mode='overwrite'``. A stopped run leaves
    nothing at ``path``; ``mode='resume'`` makes a rerun finish the job, or do
    nothing if the first run completed.
    """
    from stratiform.sources.scratch import fresh_path
    from stratiform.sources.sinks import read_splits, write_splits

    source = applications(spark, folder)
    labelled = stratified_split(source, LABEL, seed=SEED, **RATIOS)
    path = path or fresh_path(spark, "loan-splits")
    write_splits(labelled, path, mode=mode, parameters={"label": LABEL, "seed": SEED, **RATIOS})
    return read_splits(spark, path, source.schema).select(*labelled.columns)


def applicant_grouped_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 64/16/20 split with all applications of a person in one set, so that none is both learned from and tested."""
    return grouped_split(applications(spark, folder), "applicant_id", seed=SEED, **RATIOS)


def extend_loan_splits(
    spark: SparkSession, folder: str, path: str | None = None, since: str = "2024-01-01"
) -> DataFrame:
    """Store the sets of the applications received before ``since``, add the later ones as a delivery, read all back.

    Each batch is split by itself, so the delivery moves no earlier row to another set.
    """
    from stratiform.sources.scratch import fresh_path
    from stratiform.sources.split_store import add_delivery, stored_splits

    path = path or fresh_path(spark, "growing-loan-splits")
    source, new = applications(spark, folder), F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    add_delivery(source.where(~new), path, f"before-{since}", LABEL, seed=SEED, **RATIOS)
    add_delivery(source.where(new), path, f"since-{since}", LABEL, seed=SEED, **RATIOS)
    return stored_splits(spark, path)


def csv_roundtrip_check(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the applications as CSV, read them back with their schema, count changed values."""
    from stratiform.plans.checks import column_roundtrip_report
    from stratiform.sources.scratch import fresh_path
    from stratiform.sources.sinks import read_csv_with_schema, write_csv

    source = applications(spark, folder)
    path = path or fresh_path(spark, "applications-csv")
    write_csv(source, path)
    back = read_csv_with_schema(spark, path, source.schema)
    return column_roundtrip_report(source, back)


def split_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one applicant, or exact copies of one record, that the split puts in more than one set.

    A model evaluated on test rows whose twins it trained on looks better than
    it is. One row per kind of group (``identical_rows``, ``same_applicant``)
    with the counts of :func:`stratiform.plans.checks.group_spread`.
    """
    from stratiform.functions.ordering import row_digest
    from stratiform.plans.checks import group_spread

    labelled = applications_split(spark, folder)
    content = [c for c in labelled.columns if c != "split"]
    copies = group_spread(labelled, row_digest(content)).select(F.lit("identical_rows").alias("check"), "*")
    applicants = group_spread(labelled, F.col("applicant_id")).select(F.lit("same_applicant").alias("check"), "*")
    return copies.unionByName(applicants)


def split_stability_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the keyless split gives every row the same set after the table is rewritten.

    The applications are written again with another file layout (a different
    number of files, rows in another order) and split again with the same
    seed. One row: ``n_rows``, ``n_differing`` (labelled rows of one run not
    matched in the other, as multisets over all columns and the set) and
    ``stable``. Membership that depended on row order or partitioning would
    show up here.
    """
    from stratiform.plans.checks import multiset_difference
    from stratiform.sources.scratch import materialize

    source = applications(spark, folder)
    # The number of files follows the table's size, so that no task writes more of a larger table.
    files = 2 * source.rdd.getNumPartitions() + 5
    relaid = materialize(source.repartition(files, F.col("application_id")), "relaid-applications")
    first = stratified_split(source, LABEL, seed=SEED, **RATIOS)
    second = stratified_split(relaid, LABEL, seed=SEED, **RATIOS)
    diff = multiset_difference(first, second)
    return diff.select(
        F.col("n_input").alias("n_rows"),
        (F.col("n_missing") + F.col("n_extra") + F.col("n_multi")).alias("n_differing"),
        ((F.col("n_missing") + F.col("n_extra") + F.col("n_multi")) == 0).alias("stable"),
    )
