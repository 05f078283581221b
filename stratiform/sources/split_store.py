"""Train, validation and test sets that grow by deliveries, each visible at once or not at all.

A delivery's rows go to a folder of their own. Only then a small commit file is renamed into place, which
readers go by. A stopped delivery has no commit file: it is invisible and can simply be added again. Stored
rows are never rewritten, so an earlier row never changes its set.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratiform.operators.split import SPLIT_COLUMN, stratified_split
from stratiform.sources import files


def _commits(spark: SparkSession, path: str) -> dict[str, dict]:
    """What each committed delivery recorded, by name."""
    names = [name for name in files.names_in(spark, f"{path}/_commits") if name.endswith(".json")]
    return {name.removesuffix(".json"): files.read_json(spark, f"{path}/_commits/{name}") for name in names}


def _types(schema: T.StructType) -> list[list[str]]:
    return [[field.name, field.dataType.simpleString()] for field in schema.fields]


def add_delivery(
    rows: DataFrame,
    path: str,
    name: str,
    label: str,
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    key: str | None = None,
) -> None:
    """Split ``rows`` by themselves, stratified on ``label``, and add them to the sets stored at ``path``.

    Ratios, labels, class sizes and columns are checked before anything is written; the first delivery decides
    the columns. ``name`` (letters, digits, ``.``, ``_`` and ``-``) identifies the delivery and can be used once:
    a delivery that is already stored is refused with ``FileExistsError``, also when two jobs add it together.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(f"delivery name {name!r} may hold letters, digits, '.', '_' and '-' only")
    spark = rows.sparkSession
    stored = _commits(spark, path)
    if name in stored:
        raise FileExistsError(f"delivery {name!r} is already stored at {path}")
    for other in stored.values():
        if _types(T.StructType.fromJson(other["schema"])) != _types(rows.schema):
            raise ValueError(f"delivery {name!r} has other columns than the rows stored at {path}")
    labelled = stratified_split(rows, label, train=train, val=val, test=test, seed=seed, key=key)
    folder = f"delivery={name}.{uuid.uuid4().hex}"
    labelled.write.partitionBy(SPLIT_COLUMN).parquet(f"{path}/{folder}")
    note = {"folder": folder, "label": label, "ratios": [train, val, test], "seed": seed, "schema": json.loads(rows.schema.json())}
    draft = f"{path}/_commits/{folder}.draft"
    files.write_json(spark, draft, note)
    try:
        files.move(spark, draft, f"{path}/_commits/{name}.json")
    except Exception as error:
        if files.exists(spark, f"{path}/_commits/{name}.json"):
            raise FileExistsError(f"delivery {name!r} was stored at {path} by another job") from error
        raise


def stored_splits(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the committed deliveries, with their ``split``."""
    stored = _commits(spark, path)
    if not stored:
        raise FileNotFoundError(f"no deliveries are stored at {path}")
    schema = T.StructType.fromJson(next(iter(stored.values()))["schema"])
    columns = [f"`{name}`" for name in [*schema.names, SPLIT_COLUMN]]
    full = T.StructType([*schema.fields, T.StructField(SPLIT_COLUMN, T.StringType())])
    folders = [f"{path}/{note['folder']}" for note in stored.values()]
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*columns)
