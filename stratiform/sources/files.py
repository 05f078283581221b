"""Small files and folders on whatever file system a path names, through Spark's Hadoop client."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, place = _hadoop(spark, path)
    return fs.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, sorted; none if there is no such folder."""
    fs, place = _hadoop(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(place)) if fs.exists(place) else []


def read_json(spark: SparkSession, path: str):
    """The content of a small JSON file, or None if there is no such file."""
    fs, place = _hadoop(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content) -> None:
    """Write a small JSON file that must not exist yet."""
    fs, place = _hadoop(spark, path)
    stream = fs.create(place, False)
    try:
        stream.write(bytearray(json.dumps(content, sort_keys=True), "utf-8"))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder in one step; fails, and changes nothing, if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    fs, place = _hadoop(spark, source)
    _, goal = _hadoop(spark, target)
    if not fs.exists(goal.getParent()):
        fs.mkdirs(goal.getParent())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(place), fs.makeQualified(goal), options)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, place = _hadoop(spark, path)
    fs.delete(place, True)
