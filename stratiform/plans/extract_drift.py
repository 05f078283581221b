"""How far delivered CSV extracts stray from the loan book that the default model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.csv_text import fits_double, null_if_token
from stratiform.functions.prefix_sums import add_running_sums
from stratiform.plans.extracts import extract_header, extract_records
from stratiform.plans.loan_book import applications
from stratiform.sources.extracts import data_records
from stratiform.sources.scratch import materialize

NUMBERS = ("applicant_age", "annual_income", "amount", "rate_pct", "income_share", "history_years")
TEXTS = ("home_status", "purpose", "grade", "prior_default")
PARTS = 10
"""Equally full ranges into which the loan book's numbers are cut."""
LEAST_SHARE = 1e-4
"""Smaller shares count as this one, so that a bin empty on one side has a finite weight."""


def _long(rows: DataFrame, names: tuple[str, ...], value, kept: tuple[str, ...] = ()) -> DataFrame:
    """One row (kept columns, column_name, value) per row and named column."""
    pairs = F.array(*(F.struct(F.lit(name).alias("column_name"), value(name).alias("value")) for name in names))
    return rows.select(*kept, F.explode(pairs).alias("pair")).select(*kept, "pair.*")


def range_limits(numbers: DataFrame, parts: int = PARTS) -> dict[str, list[float]]:
    """Per column of (column_name, value) the distinct exact quantiles at 1/parts, 2/parts and so on.

    A quantile is the smallest value that at least its share of the non-null values don't exceed. Distinct values
    are counted first and summed in ranges, so no task sorts a column.
    """
    counts = numbers.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    scale = F.signum("value") * F.log1p(F.abs("value")) * 64
    counts = counts.withColumn("range", F.floor(F.greatest(F.lit(-1e6), F.least(F.lit(1e6), scale))))
    sums = materialize(add_running_sums(counts, ["column_name"], "value", {"below": F.col("n")}, block_col="range"), "value-counts")
    totals = sums.groupBy("column_name").agg(F.sum("n").alias("total"))
    reached = lambda k: F.min(F.when((F.col("below") + F.col("n")) * parts >= k * F.col("total"), F.col("value")))
    rows = sums.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.array(*map(reached, range(1, parts))).alias("limits"))
    return {row["column_name"]: sorted(set(row["limits"])) for row in rows.collect()}


def _bins(rows: DataFrame, number, limits: dict[str, list[float]], kept: tuple[str, ...] = ()) -> DataFrame:
    """Rows (kept columns, column_name, bin, n): how many values fall in each bin; missing ones in the empty one."""

    def place(name: str) -> Column:
        passed = [F.when(number(name) > limit, 1).otherwise(0) for limit in limits.get(name, [])]
        return F.when(number(name).isNotNull(), sum(passed, F.lit(0)).cast("string")).otherwise("")

    text = lambda name: F.coalesce(F.upper(F.trim(F.col(name))), F.lit(""))
    long = _long(rows, NUMBERS + TEXTS, lambda name: place(name) if name in NUMBERS else text(name), kept)
    return long.groupBy(*kept, "column_name", F.col("value").alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def extract_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of every extract file and column: (file_name, column_name, n, n_missing, psi).

    ``psi`` sums (p - q) ln(p / q) over bins, p being the bin's share of the file's records and q that of the loan
    book. Bins are ranges of numbers, distinct texts, and missing values, which include fields that don't hold the
    number they should. Records with surplus fields are left out. 0 means no drift; above 0.25 is a marked one.
    """
    loans = applications(spark, folder)
    stored = lambda name: F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    limits = range_limits(_long(loans, NUMBERS, stored))
    records = extract_records(spark, folder)
    header = extract_header(spark, folder, records)
    fields = data_records(records).where(F.size("fields") <= len(header)).select(
        "file_name", *(null_if_token(F.try_element_at("fields", F.lit(i + 1))).alias(name) for i, name in enumerate(header))
    )
    delivered = lambda name: F.when(fits_double(F.col(name)), F.col(name).try_cast("double"))
    known = _bins(loans, stored, limits).withColumnRenamed("n", "stored")
    known = materialize(known.withColumn("q", F.greatest(F.col("stored") / max(loans.count(), 1), F.lit(LEAST_SHARE))), "known-bins")
    found = materialize(_bins(fields, delivered, limits, ("file_name",)), "delivered-bins")
    term = lambda p, q: (p - q) * F.ln(p / q)
    least = F.lit(LEAST_SHARE)
    # What a file without any value in the loan book's bins would have; bins that it fills then change their terms.
    empty = known.groupBy("column_name").agg(F.sum(term(least, F.col("q"))).alias("empty"))
    sizes = found.groupBy("file_name", "column_name").agg(F.sum("n").alias("records"))
    p, q = F.greatest(F.col("n") / F.col("records"), least), F.coalesce("q", least)
    return (
        found.join(sizes, ["file_name", "column_name"])
        .join(known.drop("stored"), ["column_name", "bin"], "left")
        .groupBy("file_name", "column_name")
        .agg(F.first("records").alias("n"), F.sum(F.when(F.col("bin") == "", F.col("n")).otherwise(0)).alias("n_missing"), F.sum(term(p, q) - term(least, q)).alias("change"))
        .join(empty, "column_name", "left")
        .select("file_name", "column_name", "n", "n_missing", (F.col("change") + F.coalesce("empty", F.lit(0.0))).alias("psi"))
        .orderBy("file_name", "column_name")
    )
