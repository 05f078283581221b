"""Logged split requests: validate each against the split rules, run the valid ones.

The request log is small metadata (one row per analyst request). Its rows are
read on the driver; every check that touches the data is a Spark aggregation
over the applications table, computed once per distinct label or key column
and shared by all requests that name it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.operators.quotas import (
    RATIO_TOLERANCE,
    holdout_quotas,
    relative_val_fraction,
    split_quotas,
)
from stratiform.operators.split import BROADCAST_CLASSES, SPLIT_NAMES, class_counts, class_table, quotas_of_many
from stratiform.sources.tables import read_table

REQUESTS = "split_requests"
APPLICATIONS = "credit_applications"
SEED_MAX = 2**32 - 1

REASONS = (
    "ratio_sum",
    "ratio_range",
    "unknown_column",
    "bad_seed",
    "key_not_unique",
    "null_label",
    "class_too_small",
)


def _class_profile(df: DataFrame, label: str) -> dict:
    """Null count, smallest class and class counts of a label column.

    ``classes`` is empty if a split is impossible anyway, and a table (label, n) if there are too many for the driver.
    """
    value = F.col(f"`{label}`")
    missing = value.isNull()
    if isinstance(df.schema[label].dataType, (T.DoubleType, T.FloatType)):
        missing |= F.isnan(value)
    counts = df.groupBy(value.alias("v"), missing.alias("missing")).agg(F.count(F.lit(1)).alias("n"))
    facts = counts.agg(
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.min(F.when(~F.col("missing"), F.col("n"))), F.lit(0)).alias("smallest"),
    ).first()
    classes = {}
    if not facts["nulls"] and facts["smallest"] > 1:
        classes = class_counts(df, label, BROADCAST_CLASSES)
        classes = class_table(df, label) if classes is None else classes
    return {**facts.asDict(), "classes": classes}


def _key_unique(df: DataFrame, key: str) -> bool:
    c = F.col(f"`{key}`")
    has_null = df.where(c.isNull()).limit(1).count() > 0
    if has_null:
        return False
    repeated = df.groupBy(c).count().where(F.col("count") > 1).limit(1).count()
    return repeated == 0


def _quota_problem(classes: dict | DataFrame, train: float, val: float, test: float) -> bool:
    try:
        if isinstance(classes, DataFrame):
            quotas_of_many(classes, train, val, test)
            return False
        held = holdout_quotas(classes, test, stage="test holdout")
        rest = {c: classes[c] - held[c] for c in classes}
        holdout_quotas(rest, relative_val_fraction(train, val), stage="validation holdout")
    except ValueError:
        return True
    return False


def check_request(request: dict, columns: list[str], profiles, key_checks) -> str | None:
    """The first failing check of one request, or None when it may run."""
    train, val, test = request["train_size"], request["val_size"], request["test_size"]
    if not abs((train + val + test) - 1.0) < RATIO_TOLERANCE:
        return "ratio_sum"
    if not all(0.0 < r < 1.0 for r in (train, val, test)):
        return "ratio_range"
    target, key = request["target_column"], request["key_column"]
    if target not in columns or (key is not None and key not in columns):
        return "unknown_column"
    seed = request["random_state"]
    if seed is None or not 0 <= seed <= SEED_MAX:
        return "bad_seed"
    if key is not None and not key_checks(key):
        return "key_not_unique"
    profile = profiles(target)
    if profile["nulls"] > 0:
        return "null_label"
    if profile["smallest"] < 2:
        return "class_too_small"
    if _quota_problem(profile["classes"], train, val, test):
        return "class_too_small"
    return None


def validate_requests(
    requests: DataFrame, table: DataFrame, profile_cache: dict | None = None
) -> list[tuple[dict, str | None]]:
    """Each request with its refusal reason (None when valid), in request order.

    ``profile_cache`` (label column -> class profile) is filled as labels are
    profiled, so callers can reuse the class counts.
    """
    rows = requests.orderBy("request_id").collect()
    profile_cache = {} if profile_cache is None else profile_cache
    key_cache: dict = {}

    def profiles(label):
        if label not in profile_cache:
            profile_cache[label] = _class_profile(table, label)
        return profile_cache[label]

    def key_checks(key):
        if key not in key_cache:
            key_cache[key] = _key_unique(table, key)
        return key_cache[key]

    columns = table.columns
    return [(r.asDict(), check_request(r.asDict(), columns, profiles, key_checks)) for r in rows]


def validate_split_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, ok, reason)`` for every logged request; reason is the first failing check."""
    results = validate_requests(read_table(spark, folder, REQUESTS), read_table(spark, folder, APPLICATIONS))
    rows = [(req["request_id"], reason is None, reason) for req, reason in results]
    return spark.createDataFrame(rows, "request_id bigint, ok boolean, reason string").orderBy("request_id")


def _set_sizes(request: dict, classes: DataFrame) -> DataFrame:
    """(request_id, split, label, n) of a request on a label with very many classes."""
    quotas = quotas_of_many(classes, request["train_size"], request["val_size"], request["test_size"])
    sets = F.array(*(F.struct(F.lit(name).alias("split"), F.col(f"n_{name}").alias("n")) for name in SPLIT_NAMES))
    rows = quotas.select(F.lit(request["request_id"]).cast("long").alias("request_id"), F.col("label").cast("string"), F.explode(sets).alias("set"))
    return rows.select("request_id", "set.split", "label", "set.n").where("n > 0")


def run_split_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Set sizes of every valid request on the applications; rows per request, split and label.

    The sizes are the request's exact quotas, so each label column is counted once however many requests
    name it. Refused requests are skipped. Labels are reported as strings, since requests name columns of
    different types; :func:`stratiform.operators.split.stratified_split` gives the rows of a request.
    """
    table = read_table(spark, folder, APPLICATIONS)
    profiles: dict = {}
    results = validate_requests(read_table(spark, folder, REQUESTS), table, profiles)
    sizes: dict[str, list] = {}
    large = []
    for req, reason in results:
        if reason is None:
            classes = profiles[req["target_column"]]["classes"]
            if isinstance(classes, DataFrame):
                large.append(_set_sizes(req, classes))
                continue
            for quota in split_quotas(classes, req["train_size"], req["val_size"], req["test_size"]):
                counts = zip(SPLIT_NAMES, (quota.n_train, quota.n_val, quota.n_test), strict=True)
                rows = [(req["request_id"], name, quota.label, n) for name, n in counts if n]
                sizes.setdefault(req["target_column"], []).extend(rows)
    empty = spark.createDataFrame([], "request_id bigint, split string, label string, n bigint")
    reports = [
        spark.createDataFrame(
            rows,
            T.StructType(
                [
                    T.StructField("request_id", T.LongType()),
                    T.StructField("split", T.StringType()),
                    T.StructField("label", table.schema[target].dataType),
                    T.StructField("n", T.LongType()),
                ]
            ),
        ).withColumn("label", F.col("label").cast("string"))
        for target, rows in sizes.items()
    ]
    return reduce(DataFrame.unionByName, [*reports, *large], empty).orderBy("request_id", "split", "label")
