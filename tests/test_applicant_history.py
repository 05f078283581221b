"""Features of earlier applications, and the current record of each application, against plain versions."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from stratiform.plans import applicant_history
from stratiform.plans.applicant_history import with_applicant_history
from stratiform.streaming import jobs
from stratiform.streaming.sources import table_stream

LOANS = "applicant_id long, application_id long, applied_at timestamp_ntz, received_at timestamp_ntz, amount double, loan_status long"


def made_up_loans(seed: int) -> list[tuple]:
    """Few applicants, dates and amounts, so that ties, copies and corrections are frequent; made up for the test."""
    draw = random.Random(seed)
    rows = []
    for _ in range(400):
        day = datetime(2020, 1, 1) + timedelta(days=draw.choice([0, 1, 30, 364, 365, 366, 700, 731]), hours=draw.choice([0, 0, 5]))
        amount = draw.choice([100.0, 100.0, 250.0, 900.0, float("nan")])
        received = day + timedelta(days=draw.choice([0, 0, 1, 365, -2]))
        rows.append((draw.choice([1, 1, 1, 2, 3, 4]), draw.randrange(60), day, received, amount, draw.randrange(2)))
    return [*rows, *rows[:40], (None, 5, day, day, 1.0, 0), (1, None, day, day, 1.0, 0), (9, 90, None, day, 1.0, 0), (9, 91, day, None, 1.0, 0)]


def history_of(row: tuple, rows: list[tuple]) -> tuple:
    who, item, applied = row[:3]
    if None in (who, item, applied):
        return 0, 0, None, None
    known = [r for r in rows if None not in (r[1], r[3]) and r[0] == who and r[1] != item and r[3] < applied]
    amounts = [r[4] for r in known if r[4] == r[4]]
    recent = {r[1] for r in known if r[3] >= applied - timedelta(days=365)}
    return len({r[1] for r in known}), len(recent), max((r[2] for r in known if r[2]), default=None), max(amounts, default=None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_equals_comparing_all_rows(spark, seed):
    rows = made_up_loans(seed)
    found = with_applicant_history(spark.createDataFrame(rows, LOANS)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*row, *history_of(row, rows))) for row in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_history_of_the_loan_book_equals_its_sql(spark, data_dir, sf):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW credit_applications AS SELECT * FROM '{data_dir / sf / 'credit_applications.parquet'}'")
    want = con.execute(Path(applicant_history.__file__).with_suffix(".sql").read_text()).fetchall()
    found = applicant_history.applicant_history_features(spark, str(data_dir / sf)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


@pytest.mark.parametrize("many", [1, 100])
def test_applicants_with_many_rows_are_treated_alike(spark, monkeypatch, many):
    monkeypatch.setattr(applicant_history, "MANY_ROWS", many)
    rows = made_up_loans(4)
    found = with_applicant_history(spark.createDataFrame(rows, LOANS)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*row, *history_of(row, rows))) for row in rows)


def test_history_moves_the_rows_between_tasks_only_to_deal_and_to_join_them(spark):
    found = with_applicant_history(spark.createDataFrame(made_up_loans(5), LOANS))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 3


def test_history_of_an_empty_table(spark):
    assert with_applicant_history(spark.createDataFrame([], LOANS)).count() == 0


def test_current_records_whatever_the_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 3)
    draw = random.Random(5)
    schema = "id long, seen long, note string, size double"
    rows = [(draw.randrange(50), draw.randrange(4), draw.choice([None, "", "a", "Z", "é", "\U0001f600", "￮"]), draw.choice([None, 1.0])) for _ in range(800)]
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))

    def arrive(part: list[tuple]) -> list[tuple]:
        spark.createDataFrame(part, schema).repartition(4).write.mode("append").parquet(landing)
        stream = table_stream(spark, landing, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        jobs.current_records_stream(stream, "id", "seen", sink, checkpoint).awaitTermination()
        return sorted(map(tuple, jobs.current_records(spark, "id", "seen", sink).collect()), key=repr)

    def expected(known: list[tuple]) -> list[tuple]:
        rank = lambda r: (r[1], r[2] is not None, (r[2] or "").encode(), r[3] is not None)
        return sorted((max((r for r in known if r[0] == i), key=rank) for i in {r[0] for r in known}), key=repr)

    assert arrive(rows[:300]) == expected(rows[:300])
    assert arrive(rows[300:500]) == expected(rows[:500])
    assert arrive(rows[500:] + rows[:100]) == expected(rows)
