"""Jobs over the raw CSV extracts that branches deliver (``credit_csv_lines``).

The table holds one row per physical line of each delivered file. The jobs
rebuild the files' records (quoted line breaks included), check them against
their headers, count missing-value tokens, infer types, load, and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.functions.csv_text import NULL_TOKENS, null_if_token
from stratiform.operators import profile
from stratiform.operators.inference import cast_columns, infer_column_types, schema_report
from stratiform.operators.nulls import null_token_census
from stratiform.operators.quotas import check_ratios
from stratiform.operators.split import stratified_split
from stratiform.plans.prepare import Prepared
from stratiform.sources.csv_load import LoadResult, load_records
from stratiform.sources.extracts import (
    assemble_records,
    common_header,
    common_header_of_lines,
    data_records,
    file_headers,
    first_line_headers,
)
from stratiform.sources.scratch import fresh_path, materialize
from stratiform.sources.tables import read_table

LINES = "credit_csv_lines"
LABEL = "loan_status"
RATIOS = {"train": 0.64, "val": 0.16, "test": 0.2}
SEED = 42

# The layout of a branch extract, in header order, with the types callers
# give when they load without inference.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("applicant_age", T.LongType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("home_status", T.StringType()),
        T.StructField("employment_years", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("rate_pct", T.DoubleType()),
        T.StructField("income_share", T.DoubleType()),
        T.StructField("prior_default", T.StringType()),
        T.StructField("history_years", T.LongType()),
        T.StructField("applied_on", T.StringType()),
        T.StructField("loan_status", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV records of every delivered extract, rebuilt from its lines."""
    return assemble_records(read_table(spark, folder, LINES))


def extract_header(spark: SparkSession, folder: str, records: DataFrame) -> list[str]:
    """The header shared by all extracts: from first lines when possible, else from the records."""
    header = common_header_of_lines(read_table(spark, folder, LINES))
    return header if header is not None else common_header(records)


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per file its resolved header: from line 1, or from the records if a header spans lines."""
    heads = first_line_headers(read_table(spark, folder, LINES))
    return heads if heads.where("open_quote").isEmpty() else file_headers(extract_records(spark, folder))


def resolve_csv_header(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and header field: the final column name (blank and repeated names made distinct)."""
    return _headers(spark, folder).select(
        "file_name", F.posexplode("columns").alias("position", "column_name")
    ).select("file_name", F.col("position").cast("bigint"), "column_name").orderBy("file_name", "position")


def csv_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record whose field count differs from its file's header."""
    records = extract_records(spark, folder)
    expected = _headers(spark, folder).select("file_name", F.size("columns").cast("bigint").alias("n_expected"))
    data = data_records(records).select("file_name", "line_no", F.size("fields").cast("bigint").alias("n_fields"))
    widths = expected.select("n_expected").distinct().limit(2).collect()
    if len(widths) == 1:
        # Every file has the same header width: no join, so no file is gathered in one task.
        data = data.withColumn("n_expected", F.lit(widths[0]["n_expected"]).cast("bigint"))
    else:
        data = data.join(expected, "file_name")
    return (
        data.where(F.col("n_fields") != F.col("n_expected"))
        .select(
            "file_name",
            "line_no",
            "n_fields",
            "n_expected",
            F.when(F.col("n_fields") < F.col("n_expected"), "short").otherwise("long").alias("kind"),
        )
        .orderBy("file_name", "line_no")
    )


def null_token_census_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and token, fields holding the token (surplus and repeated records included)."""
    records = extract_records(spark, folder)
    header = extract_header(spark, folder, records)
    return null_token_census(data_records(records), header, NULL_TOKENS)


def _records_within_header(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    records = extract_records(spark, folder)
    header = extract_header(spark, folder, records)
    data = data_records(records).where(F.size("fields") <= len(header))
    return data, header


def normalize_extract_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with at most the header's fields, tokens as nulls, other text untouched."""
    data, header = _records_within_header(spark, folder)
    return data.select(
        *[null_if_token(F.try_element_at("fields", F.lit(i + 1))).alias(n) for i, n in enumerate(header)]
    )


def infer_extract_types(spark: SparkSession, folder: str) -> DataFrame:
    """The normalized records with each column cast to the type inferred over all files."""
    text = materialize(normalize_extract_nulls(spark, folder), "extract-text")
    return cast_columns(text, infer_column_types(text))


def inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The type inference assigns to each header column, surplus-field records excluded."""
    text = normalize_extract_nulls(spark, folder)
    return schema_report(text, infer_column_types(text))


def load_extracts(lines: DataFrame, on_surplus: str = "fail", schema: T.StructType | None = None) -> LoadResult:
    """Load extract lines into a typed table (see :func:`stratiform.sources.csv_load.load_records`)."""
    return load_records(assemble_records(lines), schema=schema, on_surplus=on_surplus)


def csv_scan_explicit_schema(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Load the extracts with the fixed extract schema; no inference pass.

    Records with surplus fields or a value that does not convert go to a
    quarantine output with file name, line number and raw text.
    """
    result = load_extracts(read_table(spark, folder, LINES), on_surplus="quarantine", schema=EXTRACT_SCHEMA)
    result.rejected.write.parquet(rejected_path or fresh_path(spark, "rejected-records"))
    return result.table


def class_distribution_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Label mix of each delivered file, labels compared as text."""
    data, header = _records_within_header(spark, folder)
    position = header.index(LABEL) + 1
    labelled = data.select(
        "file_name", null_if_token(F.try_element_at("fields", F.lit(position))).alias("label")
    )
    return profile.grouped_class_distribution(
        labelled, ["file_name"], "label", group_total="n_file", total_includes_nulls=False
    ).select(
        "file_name", "label", "n", "share", "n_file"
    )


def prepare_from_extracts(
    lines: DataFrame, rejected_path: str, label: str = LABEL, seed: int = SEED, **ratios
) -> Prepared:
    """Load extracts (quarantining surplus-field and unlabelled records), split them and report."""
    ratios = ratios or RATIOS
    check_ratios(ratios["train"], ratios["val"], ratios["test"])
    # The loader stages the parsed records, so the table reads them, not the raw lines.
    result = load_records(assemble_records(lines), on_surplus="quarantine", provenance=True)
    table = result.table
    unlabelled = table.where(F.col(label).isNull()).select(
        F.col("source_file").alias("file_name"),
        F.col("source_line").alias("line_no"),
        F.lit("no label").alias("reason"),
        F.col("source_text").alias("raw_text"),
    )
    result.rejected.unionByName(unlabelled).write.parquet(rejected_path)
    rows = table.where(F.col(label).isNotNull()).drop("source_file", "source_line", "source_text")
    labelled = stratified_split(rows, label, seed=seed, **ratios)
    return Prepared(labelled, profile.split_report(labelled, label))


def prepare_from_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """From raw extracts to the split report: load, split 64/16/20 on loan_status, report."""
    return prepare_from_extracts(
        read_table(spark, folder, LINES), fresh_path(spark, "rejected-records"), **RATIOS
    ).report
