"""Split output that survives stops, and streaming jobs that survive restarts."""

import time

import pytest
from pyspark.sql import functions as F

from stratiform.operators.split import stratified_split
from stratiform.streaming import jobs
from stratiform.streaming.sinks import read_batches
from stratiform.streaming.sources import file_arrivals, table_stream


@pytest.fixture(scope="module")
def loans(spark):
    # Made-up rows: text with quotes, commas, line breaks, padding and an empty string.
    notes = ['said "ok, later"', "line one\nline two", "  padded  ", "", None, "Ünïcode"]
    rows = [
        (i, i % 4 == 0 and 1 or 0, notes[i % len(notes)], i * 0.1, f"2024-01-{1 + i % 28:02d} 10:00:00.123456")
        for i in range(1, 121)
    ]
    return spark.createDataFrame(rows, "id bigint, loan_status bigint, notes string, amount double, at string").withColumn(
        "at", F.to_timestamp_ntz("at")
    )


def _land(folder, name, df, when):
    df.write.parquet(str(folder / f"staging-{name}"))
    for part in (folder / f"staging-{name}").glob("part-*.parquet"):
        target = folder / "landing" / f"{name}-{part.name}"
        part.rename(target)
        import os

        os.utime(target, (when, when))


def test_running_counts_survive_restart(spark, loans, tmp_path):
    (tmp_path / "landing").mkdir()
    base = time.time() - 100
    for i in range(4):
        _land(tmp_path, f"b{i}", loans.where(F.col("id") % 4 == i).coalesce(1), base + i)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def start():
        stream = table_stream(spark, str(tmp_path / "landing"), loans.schema, max_files_per_trigger=1)
        return jobs.running_class_counts(stream, "loan_status", sink, checkpoint)

    first = start()
    while first.isActive and first.lastProgress is None:
        time.sleep(0.05)
    first.stop()
    second = start()
    second.awaitTermination()
    got = {r["label"]: r["n"] for r in jobs.current_class_distribution(spark, sink).collect()}
    assert got == {0: 90, 1: 30}
    # A file landing later is counted once more, not the others again.
    _land(tmp_path, "late", loans.where("id <= 8").coalesce(1), time.time())
    start().awaitTermination()
    got = {r["label"]: r["n"] for r in jobs.current_class_distribution(spark, sink).collect()}
    assert got == {0: 96, 1: 32}


def test_census_and_ingest_per_file(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up extract files: tokens, a quoted line break, a short and a long record, CR LF endings.
    (landing / "a.csv").write_text('x,y,z\n1,NA,"p\nq"\n2,,r\n3\n4,5,6,7\n')
    (landing / "b.csv").write_bytes(b"x,y,z\r\n5,null,s\r\n\r\n6,N/A,t\r\n")
    census_sink = str(tmp_path / "census")
    jobs.running_token_census(
        file_arrivals(spark, str(landing), max_files_per_trigger=1), census_sink, str(tmp_path / "c1")
    ).awaitTermination()
    census = {(r["column_name"], r["token"]): r["n"] for r in jobs.current_token_census(spark, census_sink).collect()}
    assert census == {("y", "NA"): 1, ("y", ""): 1, ("y", "null"): 1, ("y", "N/A"): 1}
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("x", T.LongType()), T.StructField("y", T.LongType()), T.StructField("z", T.StringType())]
    )
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    jobs.ingest_extracts(
        file_arrivals(spark, str(landing), max_files_per_trigger=1), schema, table, quarantine, str(tmp_path / "c2")
    ).awaitTermination()
    rows = sorted(tuple(r) for r in read_batches(spark, table).drop("batch_id").collect())
    assert rows == [
        (1, None, "p\nq", "a.csv"),
        (2, None, "r", "a.csv"),
        (3, None, None, "a.csv"),
        (5, None, "s", "b.csv"),
        (6, None, "t", "b.csv"),
    ]
    rejected = read_batches(spark, quarantine).collect()
    assert [(r["line_no"], r["raw_text"]) for r in rejected] == [(6, "4,5,6,7")]


def test_a_backlog_of_files_is_taken_at_once_and_counted_by_file(spark, tmp_path):
    from pyspark.sql import types as T

    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up extract files that name their columns differently; one is empty.
    (landing / "a.csv").write_text("x,y\n1,NA\n2,NA,NA\n")
    (landing / "b.csv").write_text("x,z\nNA,3\n")
    (landing / "c.csv").write_text("")
    sink, table, rejected = (str(tmp_path / name) for name in ("census", "table", "rejected"))
    arrivals = lambda: file_arrivals(spark, str(landing), max_bytes_per_trigger=1 << 20)
    jobs.running_token_census(arrivals(), sink, str(tmp_path / "c1")).awaitTermination()
    assert [tuple(r) for r in jobs.current_token_census(spark, sink).collect()] == [("x", "NA", 1), ("y", "NA", 2)]
    counted = read_batches(spark, sink)
    assert {r["file_name"].rpartition("/")[2] for r in counted.collect()} == {"a.csv", "b.csv"}
    schema = T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())])
    jobs.ingest_extracts(arrivals(), schema, table, rejected, str(tmp_path / "c2")).awaitTermination()
    loaded = read_batches(spark, table)
    assert sorted(map(repr, map(tuple, loaded.drop("batch_id").collect()))) == ["(1, None, 'a.csv')", "(None, 3, 'b.csv')"]
    assert [r["raw_text"] for r in read_batches(spark, rejected).collect()] == ["2,NA,NA"]
    assert {r["batch_id"] for frame in (counted, loaded) for r in frame.collect()} == {0}


def test_empty_file_does_not_stop_the_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("x,y\n1,NA\n")
    (landing / "empty.csv").write_text("")
    sink = str(tmp_path / "census")
    jobs.running_token_census(
        file_arrivals(spark, str(landing), max_files_per_trigger=1), sink, str(tmp_path / "c")
    ).awaitTermination()
    assert [tuple(r) for r in jobs.current_token_census(spark, sink).collect()] == [("y", "NA", 1)]
