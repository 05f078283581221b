"""Validation of logged split requests: one made-up request per refusal reason."""

import datetime

from stratiform.operators import split
from stratiform.plans import requests
from stratiform.plans.requests import validate_requests


def test_each_refusal_reason(spark):
    rows = []
    for i in range(1, 41):
        rows.append((i, i % 2, "A" if i % 3 else None, i if i != 40 else 39, f"g{i % 4}", 1 if i == 1 else 0))
    table = spark.createDataFrame(
        rows, "id bigint, label bigint, with_nulls string, almost_key bigint, four string, rare bigint"
    )
    now = datetime.datetime(2025, 1, 1)
    # Made-up requests, each failing one rule (or none).
    requests = [
        (1, now, "label", 0.64, 0.16, 0.2, 42, None),  # ok
        (2, now, "label", 0.6, 0.2, 0.1, 42, None),  # ratio_sum
        (3, now, "label", 0.8, 0.0, 0.2, 42, None),  # ratio_range
        (4, now, "Label", 0.64, 0.16, 0.2, 42, None),  # unknown_column
        (5, now, "label", 0.64, 0.16, 0.2, 42, "no_such_key"),  # unknown_column
        (6, now, "label", 0.64, 0.16, 0.2, -5, None),  # bad_seed
        (7, now, "label", 0.64, 0.16, 0.2, 2**32, None),  # bad_seed
        (8, now, "label", 0.64, 0.16, 0.2, 42, "almost_key"),  # key_not_unique
        (9, now, "with_nulls", 0.64, 0.16, 0.2, 42, None),  # null_label
        (10, now, "rare", 0.64, 0.16, 0.2, 42, None),  # class_too_small (one row)
        (11, now, "four", 0.05, 0.05, 0.9, 42, None),  # class_too_small (one row per class left)
        (12, now, "label", 0.64, 0.16, 0.2, 42, "id"),  # ok, keyed
    ]
    frame = spark.createDataFrame(
        requests,
        "request_id bigint, requested_at timestamp, target_column string, train_size double, "
        "val_size double, test_size double, random_state bigint, key_column string",
    )
    got = {req["request_id"]: reason for req, reason in validate_requests(frame, table)}
    assert got == {
        1: None,
        2: "ratio_sum",
        3: "ratio_range",
        4: "unknown_column",
        5: "unknown_column",
        6: "bad_seed",
        7: "bad_seed",
        8: "key_not_unique",
        9: "null_label",
        10: "class_too_small",
        11: "class_too_small",
        12: None,
    }


def test_sizes_are_those_of_the_split_however_many_classes(spark, data_dir, monkeypatch):
    folder = str(data_dir / "sf0.001")
    few = sorted(map(tuple, requests.run_split_requests(spark, folder).collect()))
    loans, logged = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("credit_applications", "split_requests"))
    valid = next(req for req, reason in validate_requests(logged, loans) if reason is None)
    made = split.stratified_split(loans, valid["target_column"], valid["train_size"], valid["val_size"], valid["test_size"], valid["random_state"])
    sizes = made.groupBy("split", valid["target_column"]).count().collect()
    assert sorted((valid["request_id"], r[0], str(r[1]), r[2]) for r in sizes) == [row for row in few if row[0] == valid["request_id"]]
    monkeypatch.setattr(requests, "BROADCAST_CLASSES", 1)
    assert sorted(map(tuple, requests.run_split_requests(spark, folder).collect())) == few
