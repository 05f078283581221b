"""The prepare job: split a labelled table and report on the sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratiform.operators.profile import split_report
from stratiform.operators.quotas import check_ratios
from stratiform.operators.split import stratified_split


@dataclass
class Prepared:
    """The labelled rows (input columns plus ``split``) and their report."""

    labelled: DataFrame
    report: DataFrame


def prepare_dataset(
    df: DataFrame,
    label: str = "loan_status",
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    key: str | None = None,
) -> Prepared:
    """Split ``df`` stratified on ``label`` and report each set's shape and class mix.

    Ratios are checked before any data is read; class checks run on one small
    aggregation before the split is planned. Errors propagate.
    """
    check_ratios(train, val, test)
    labelled = stratified_split(df, label, train=train, val=val, test=test, seed=seed, key=key)
    return Prepared(labelled, split_report(labelled, label))


def prepare_csv(
    spark,
    path: str,
    label: str = "loan_status",
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    key: str | None = None,
) -> Prepared:
    """Load a folder of CSV files, split it stratified on ``label`` and report on the sets.

    Ratios are checked before anything is read. The loader stages the parsed
    records in the checkpoint folder, so the split's several scans read them
    rather than re-parsing the files.
    """
    from stratiform.sources.csv_scan import csv_scan

    check_ratios(train, val, test)
    table = csv_scan(spark, path)
    return prepare_dataset(table, label, train=train, val=val, test=test, seed=seed, key=key)
