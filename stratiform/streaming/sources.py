"""Streaming sources over a landing folder.

Files are picked up in the order they land (modification time), each exactly
once: Structured Streaming records which files belong to which micro-batch in
the query's checkpoint before the batch runs, so a restarted query resumes
with the next unprocessed file and a late file is simply the next arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def file_arrivals(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of newly landed file paths (one row per file, content not read).

    A micro-batch takes at most so many files, or files of at most so many bytes (one larger
    file comes alone). The second suits a backlog of many small files, since every micro-batch has a fixed cost.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(landing).select("path", "modificationTime")


def table_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of data files as they land in ``landing``, read with a fixed schema."""
    reader = spark.readStream.schema(schema).format(format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)
