"""Streaming jobs: running class counts, token census, extract ingestion, hash split and its report, current records.

Every job takes a checkpoint folder (progress and state, on shared storage)
and an output folder, starts a Structured Streaming query and returns it.
``available_now=True`` processes everything that has landed and stops;
otherwise the query keeps running with a processing-time trigger. Stopping a
query at any point and starting it again with the same folders neither loses
nor repeats input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratiform.functions.csv_text import NULL_TOKENS
from stratiform.operators.nulls import census_by_position
from stratiform.operators.profile import split_order
from stratiform.operators.split import record_hash_split
from stratiform.sources.csv_load import load_records
from stratiform.sources.csv_scan import file_records
from stratiform.sources.extracts import data_records, file_headers
from stratiform.streaming.sinks import committed_batches, latest_totals, read_batches, read_totals, write_batch, write_totals

MERGE_EVERY = 16
"""Micro-batches after which the current records are written whole."""


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def running_class_counts(
    stream: DataFrame,
    label: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-label record counts current as records arrive.

    Counts live in the streaming state store (no watermark, so no record is
    ever dropped as late); each batch writes all totals, one row per label.
    Read them with :func:`current_class_distribution`.
    """
    counts = stream.groupBy(F.col(f"`{label}`").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return _start_totals(counts, sink, checkpoint, available_now, interval)


def _start_totals(totals: DataFrame, sink: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch, batch_id: write_totals(batch, sink, batch_id)
    )
    return _start(writer, checkpoint, available_now, interval)


def current_class_distribution(spark: SparkSession, sink: str) -> DataFrame:
    """``(label, n, share)`` from the latest totals, non-null labels only, largest first."""
    totals = read_totals(spark, sink).where(F.col("label").isNotNull())
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return totals.select("label", F.col("n").cast("bigint"), share.alias("share")).orderBy(
        F.desc("n"), F.asc("label")
    )


def running_split_report(
    stream: DataFrame,
    label: str,
    sink: str,
    checkpoint: str,
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the size and class counts of the sets of :func:`hash_split_stream` current as records arrive.

    Every record counts, however late. Read the report with :func:`current_split_report`, also while the
    query runs.
    """
    labelled = record_hash_split(stream, train=train, val=val, test=test, seed=seed)
    counts = labelled.groupBy("split", F.col(f"`{label}`").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("n_cols", F.lit(len(stream.columns)).cast("bigint"))
    return _start_totals(counts, sink, checkpoint, available_now, interval)


def current_split_report(spark: SparkSession, sink: str) -> DataFrame:
    """``(split, label, n, share, n_rows, n_cols)`` from the latest totals: train, val, test, largest class first."""
    rows = F.sum("n").over(Window.partitionBy("split"))
    report = read_totals(spark, sink).select("split", "label", "n", (F.col("n") / rows).alias("share"), rows.alias("n_rows"), "n_cols")
    return report.orderBy(split_order(F.col("split")), F.desc("n"), F.asc("label"))


def _batch_files(batch: DataFrame) -> list[str]:
    # The paths of one micro-batch: bounded by the limits of the source.
    return sorted(r["path"] for r in batch.select("path").collect())


def running_token_census(
    arrivals: DataFrame,
    sink: str,
    checkpoint: str,
    tokens=NULL_TOKENS,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Count missing-value tokens per header column as extract files land.

    Each micro-batch parses its files with the distributed record reader and
    writes the counts of every file, under the names in that file's header; the
    running totals are the sum over all files.
    """
    spark = arrivals.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        files = _batch_files(batch)
        if not files:
            return
        # The batch's records are parsed once and kept while the batch runs.
        records = file_records(spark, files, require_lines=False).persist()
        try:
            counts = census_by_position(data_records(records), tokens, "file_name").join(file_headers(records), "file_name")
            names = counts.where(F.col("pos") < F.size("columns")).withColumn("column_name", F.get("columns", F.col("pos")))
            write_batch(names.select("file_name", "column_name", "token", "n"), sink, batch_id)
        finally:
            records.unpersist()

    writer = arrivals.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now, interval)


def current_token_census(spark: SparkSession, sink: str) -> DataFrame:
    """Token counts per column and token, summed over all committed batches."""
    return (
        read_batches(spark, sink)
        .groupBy("column_name", "token")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
        .orderBy("column_name", "token")
    )


def ingest_extracts(
    arrivals: DataFrame,
    schema: T.StructType,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the records of each landed extract file to ``table``, typed by ``schema``.

    Records with surplus fields or a value that does not convert go to
    ``quarantine`` with file name, line and raw text. Each file is ingested
    once, in arrival order, late files included.
    """
    spark = arrivals.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        files = _batch_files(batch)
        if not files:
            return
        records = file_records(spark, files, require_lines=False).persist()
        try:
            other = file_headers(records).where(F.size("columns") != len(schema)).first()
            if other:
                raise ValueError(f"schema has {len(schema)} columns, the header of {other['file_name']} {len(other['columns'])}: {other['columns']}")
            result = load_records(records, schema=schema, on_surplus="quarantine", provenance=True, stage=False, header=schema.names)
            rows = result.table.withColumn("source_file", F.regexp_extract("source_file", r"[^/]+$", 0))
            write_batch(rows.drop("source_line", "source_text"), table, batch_id)
            write_batch(result.rejected, quarantine, batch_id)
        finally:
            records.unpersist()

    writer = arrivals.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now, interval)


def hash_split_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Label each arriving record train / val / test at once by a seeded hash of its values.

    The assignment depends on the record and the seed only, so arrival order,
    batching, restarts and reruns never change it. Written with the exactly-once
    file sink.
    """
    labelled = record_hash_split(stream, train=train, val=val, test=test, seed=seed)
    writer = labelled.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def latest_versions(records: DataFrame, key: str, version: str) -> DataFrame:
    """One whole record per ``key``: that with the greatest ``version``.

    Among different records of that version, the greatest by its columns from left to right is taken; nulls are
    the least. The choice doesn't depend on the order of the records.
    """
    columns = [F.col(f"`{name}`") for name in records.columns]
    latest = F.max(F.struct(F.col(f"`{version}`").alias("version"), F.struct(*columns).alias("record")))
    return records.groupBy(F.col(f"`{key}`").alias("key")).agg(latest.alias("latest")).select("latest.record.*")


def current_records_stream(
    stream: DataFrame,
    key: str,
    version: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the latest version of every record while versions arrive in any order, late or repeatedly.

    Every micro-batch adds its own latest versions to ``sink``; each sixteenth also merges them with all earlier
    ones. Nothing that a reader may use is changed, so :func:`current_records` gives whole updates at any time.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        group = batch_id // MERGE_EVERY
        write_batch(latest_versions(batch, key, version), f"{sink}/arrived/{group}", batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            write_totals(_current(spark, key, version, sink, group - 1), f"{sink}/merged", group)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now, interval)


def _current(spark: SparkSession, key: str, version: str, sink: str, merged: int) -> DataFrame:
    """The latest versions in the merged table of a group of micro-batches (-1: none) and in the group after it."""
    recent = committed_batches(spark, f"{sink}/arrived/{merged + 1}")
    parts = [spark.read.parquet(*recent)] if recent else []
    if merged >= 0:
        parts.append(read_totals(spark, f"{sink}/merged", merged))
    if not parts:
        raise FileNotFoundError(f"no records under {sink}")
    return latest_versions(reduce(DataFrame.unionByName, parts), key, version)


def current_records(spark: SparkSession, key: str, version: str, sink: str) -> DataFrame:
    """The latest version of every record that has arrived, also while :func:`current_records_stream` runs."""
    merged = latest_totals(spark, f"{sink}/merged")
    return _current(spark, key, version, sink, -1 if merged is None else merged)
