"""Split and profile jobs over the general tables: orders, labels, lineitem, embeddings.

These exercise the same operators as the loan book on other shapes of data:
a keyed split with three balanced classes (orders), a small imbalanced binary
label (labels), a keyless table with repeated keys (lineitem) and ten classes
carrying an array payload (embeddings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratiform.operators import profile
from stratiform.operators.split import stratified_holdout, stratified_split
from stratiform.sources.scratch import fresh_path
from stratiform.sources.sinks import read_splits, write_splits
from stratiform.sources.tables import read_table

RATIOS = {"train": 0.64, "val": 0.16, "test": 0.2}
SEED = 42


def orders_status_split(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed 64/16/20 split of orders on ``o_orderstatus``, one labelled row per order."""
    orders = read_table(spark, folder, "orders")
    return stratified_split(orders, "o_orderstatus", key="o_orderkey", seed=SEED, **RATIOS)


def orders_status_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size and class mix of each set of the orders split."""
    return profile.split_report(orders_status_split(spark, folder), "o_orderstatus")


def orders_split_write_readback(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the orders split as CSV, one folder per split, and read it back with orders' schema."""
    orders = read_table(spark, folder, "orders")
    labelled = stratified_split(orders, "o_orderstatus", key="o_orderkey", seed=SEED, **RATIOS)
    path = path or fresh_path(spark, "orders-splits")
    write_splits(labelled, path)
    return read_splits(spark, path, orders.schema).select(*labelled.columns)


def labels_toxic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each ``toxic`` value in labels, largest first."""
    return profile.class_distribution(read_table(spark, folder, "labels"), "toxic")


def labels_toxic_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 20% test holdout of labels stratified on the imbalanced ``toxic`` label."""
    labels = read_table(spark, folder, "labels")
    return stratified_holdout(labels, "toxic", fraction=0.2, seed=SEED, key="doc_id")


def labels_toxic_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed 64/16/20 split of labels on ``toxic`` and the size and class mix of each set."""
    labels = read_table(spark, folder, "labels")
    labelled = stratified_split(labels, "toxic", key="doc_id", seed=SEED, **RATIOS)
    return profile.split_report(labelled, "toxic")


def lineitem_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of lineitem."""
    return profile.table_shape(read_table(spark, folder, "lineitem"))


def lineitem_returnflag_split(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless 64/16/20 split of lineitem on ``l_returnflag``; repeated rows stay separate rows."""
    lineitem = read_table(spark, folder, "lineitem")
    return stratified_split(lineitem, "l_returnflag", seed=SEED, **RATIOS)


def embeddings_label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed split over ten classes; the vector payload passes through untouched."""
    embeddings = read_table(spark, folder, "embeddings")
    return stratified_split(embeddings, "label", key="vec_id", seed=SEED, **RATIOS)


def rare_label_split_report(labelled_input: DataFrame, label: str = "label") -> DataFrame:
    """Split a table with a heavily imbalanced label and report the sets."""
    labelled = stratified_split(labelled_input, label, seed=SEED, **RATIOS)
    return profile.split_report(labelled, label)
