"""CSV loading: records from lines, header names, tokens, inference, ragged rows."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.functions.csv_text import NULL_TOKENS
from stratiform.operators.nulls import normalize_nulls
from stratiform.plans import extracts
from stratiform.sources.extracts import assemble_records, data_records, file_headers


def write(tmp_path, content, name="data.csv"):
    folder = tmp_path / name.replace(".", "_")
    folder.mkdir()
    (folder / name).write_bytes(content.encode("utf-8"))
    return str(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def types(df):
    return [f.dataType.simpleString() for f in df.schema.fields]


def python_records(lines):
    """Brute-force parse of each file with Python's csv module (RFC 4180 quoting)."""
    out = []
    for name, group in lines.groupby("file_name"):
        text = "\n".join(group.sort_values("line_no")["line"])
        reader = csv.reader(io.StringIO(text, newline=""), strict=True)
        for i, fields in enumerate(reader):
            if i == 0 or not fields:
                continue
            out.append((name, tuple(fields)))
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_extract_records_match_python_csv(spark, data_dir, sf):
    table = spark.read.parquet(str(data_dir / sf / "credit_csv_lines.parquet"))
    got = sorted(
        (r["file_name"], tuple(r["fields"]))
        for r in data_records(assemble_records(table, block_size=64)).collect()
    )
    assert got == python_records(table.toPandas())


def test_quotes_anywhere_match_python_csv(spark):
    # Made-up files of few characters, so that quotes stand at every place of a field and a line.
    rng = random.Random(11)
    lines, expected = [], []
    for number in range(600):
        name = f"f{number:03}"
        body = ["".join(rng.choices('a",', (3, 2, 2), k=rng.randint(0, 7))) + rng.choice(["", "", "\r"]) for _ in range(9)]
        body = ["h,h", *body, "end"]
        records = list(csv.reader(io.StringIO("\n".join(body), newline="")))
        if records[-1] == ["end"]:
            lines += [(name, i, line) for i, line in enumerate(body, 1)]
            expected += [(name, tuple(fields)) for fields in records[1:] if fields]
    assert len(expected) > 1000
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = data_records(assemble_records(table, block_size=3)).select("file_name", "fields").collect()
    assert sorted((r["file_name"], tuple(r["fields"])) for r in got) == sorted(expected)


def test_header_resolution_on_extracts(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.01" / "credit_csv_lines.parquet"))
    headers = file_headers(assemble_records(table)).collect()
    assert all(list(r["columns"]) == extracts.EXTRACT_SCHEMA.fieldNames() for r in headers)


def test_normalize_nulls_laws(spark, data_dir):
    text = extracts.normalize_extract_nulls(spark, str(data_dir / "sf0.01"))
    again = normalize_nulls(text)
    assert text.exceptAll(again).count() == 0 and text.count() == again.count()
    for c in text.columns:
        assert text.where(F.col(c).isin(list(NULL_TOKENS))).count() == 0


def test_inferred_extract_types(spark, data_dir):
    rows = extracts.inferred_schema(spark, str(data_dir / "sf0.01")).collect()
    assert [(r["column_name"], r["data_type"]) for r in rows] == [
        (f.name, f.dataType.simpleString()) for f in extracts.EXTRACT_SCHEMA.fields
    ]


def python_file_records(lines):
    """Per file: header fields and (start line, fields) of every non-blank data record."""
    files = {}
    for name, group in lines.groupby("file_name"):
        ordered = group.sort_values("line_no")
        text = "\n".join(ordered["line"])
        reader = csv.reader(io.StringIO(text, newline=""), strict=True)
        header, records = None, []
        for fields in reader:
            start = reader.line_num - sum(f.count("\n") for f in fields)
            if header is None:
                header = fields
            elif fields:
                records.append((start, fields))
        files[name] = (header, records)
    return files


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audit_census_and_file_shares_brute_force(spark, data_dir, sf):
    folder = str(data_dir / sf)
    lines = spark.read.parquet(f"{folder}/credit_csv_lines.parquet").toPandas()
    files = python_file_records(lines)

    audit = sorted(tuple(r) for r in extracts.csv_row_audit(spark, folder).collect())
    want_audit = sorted(
        (name, start, len(fields), len(header), "short" if len(fields) < len(header) else "long")
        for name, (header, records) in files.items()
        for start, fields in records
        if len(fields) != len(header)
    )
    assert audit == want_audit

    census = {(r["column_name"], r["token"]): r["n"] for r in extracts.null_token_census_job(spark, folder).collect()}
    want_census = Counter(
        (header[i], value)
        for header, records in files.values()
        for _, fields in records
        for i, value in enumerate(fields[: len(header)])
        if value in NULL_TOKENS
    )
    assert census == dict(want_census)

    shares = {(r["file_name"], r["label"]): (r["n"], r["n_file"]) for r in extracts.class_distribution_by_file(spark, folder).collect()}
    want = {}
    for name, (header, records) in files.items():
        pos = header.index("loan_status")
        labels = [f[pos] for _, f in records if len(f) <= len(header) and len(f) > pos and f[pos] not in NULL_TOKENS]
        for label, n in Counter(labels).items():
            want[(name, label)] = (n, len(labels))
    assert shares == want


def test_prepare_from_extracts_counts_are_quotas(spark, data_dir):
    from stratiform.operators.quotas import split_quotas

    folder = str(data_dir / "sf0.01")
    lines = spark.read.parquet(f"{folder}/credit_csv_lines.parquet")
    loaded = extracts.load_extracts(lines, on_surplus="quarantine").table.where("loan_status IS NOT NULL")
    counts = {r["loan_status"]: r["count"] for r in loaded.groupBy("loan_status").count().collect()}
    want = {}
    for q in split_quotas(counts, 0.64, 0.16, 0.2):
        want.update({("train", q.label): q.n_train, ("val", q.label): q.n_val, ("test", q.label): q.n_test})
    report = extracts.prepare_from_csv_extracts(spark, folder).collect()
    assert {(r["split"], r["label"]): r["n"] for r in report} == {k: v for k, v in want.items() if v}
    assert {r["n_cols"] for r in report} == {15}
