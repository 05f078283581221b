"""Prepare labelled tables for modelling on Spark: load CSV, split exactly, report, write.

The most used functions, importable from the package itself::

    from stratiform import csv_scan, stratified_split, split_report, write_splits
"""
from stratiform.operators.nulls import normalize_nulls
from stratiform.operators.profile import class_distribution, split_report, table_shape
from stratiform.operators.split import (
    bernoulli_split,
    split_views,
    stratified_holdout,
    stratified_split,
)
from stratiform.plans.prepare import prepare_csv, prepare_dataset

__all__ = [
    "bernoulli_split",
    "class_distribution",
    "normalize_nulls",
    "prepare_csv",
    "prepare_dataset",
    "split_report",
    "split_views",
    "stratified_holdout",
    "stratified_split",
    "table_shape",
]
