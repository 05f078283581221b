"""Idempotent micro-batch output.

Each micro-batch writes its rows to ``<sink>/batch_id=<id>/``, replacing that
folder if it exists. A batch that is replayed after a failure or restart has
the same id and the same input, so it replaces its own partial output rather
than adding a second copy: the sink holds every batch exactly once.

Running totals are written whole after each micro-batch, and readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratiform.sources.files import exists, names_in


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={int(batch_id)}")


def committed_batches(spark: SparkSession, sink: str) -> list[str]:
    """Folders of the batches whose write completed (they carry the success marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(sink)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("batch_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                folders.append(path.toString())
    return sorted(folders)


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """All committed batches of a sink, with their ``batch_id``.

    A batch folder without the success marker is an interrupted attempt that
    the restarted query replaces; it is never read.
    """
    folders = committed_batches(spark, sink)
    if not folders:
        raise FileNotFoundError(f"no committed batches under {sink}")
    return spark.read.option("basePath", sink).parquet(*folders)


def _totals_folder(sink: str, batch_id: int) -> str:
    """The batch number's digits in pairs, one folder below the other, so that no folder has many entries."""
    digits = f"{batch_id:010d}"
    return "/".join([sink, *(digits[i : i + 2] for i in range(0, len(digits), 2))])


def write_totals(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write the complete totals after a micro-batch, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(_totals_folder(sink, int(batch_id)))


def latest_totals(spark: SparkSession, sink: str) -> int | None:
    """Number of the latest micro-batch whose totals are complete; finds it without listing the others."""
    digits: list[str] = []
    for _ in range(5):
        names = [name for name in names_in(spark, "/".join([sink, *digits])) if name.isdigit()]
        if not names:
            return None
        digits.append(max(names, key=int))
    latest = int("".join(digits))
    for batch_id in (latest, latest - 1):
        # Batches are written in turn, so only the last one can be incomplete.
        if batch_id >= 0 and exists(spark, f"{_totals_folder(sink, batch_id)}/_SUCCESS"):
            return batch_id
    return None


def read_totals(spark: SparkSession, sink: str, batch_id: int | None = None) -> DataFrame:
    """The totals of a micro-batch, by default the latest complete ones."""
    batch_id = latest_totals(spark, sink) if batch_id is None else batch_id
    if batch_id is None:
        raise FileNotFoundError(f"no complete totals under {sink}")
    return spark.read.parquet(_totals_folder(sink, batch_id))
