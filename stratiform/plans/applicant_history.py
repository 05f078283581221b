"""What was known of an applicant's earlier applications when each application was made.

Receipts of applications and the moments at which new ones are made are put into one order of time per applicant.
Running sums and maxima along it give the features, so that no application is compared with every other one.
Applicants are dealt over the tasks once, and every step then works within a task. The few with very many rows are
spread over many tasks: their order is cut into weeks, whose totals are carried forward.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.plans.loan_book import applications
from stratiform.sources.scratch import materialize

MANY_ROWS = 100_000
"""Rows of one applicant beyond which they are spread over many tasks."""

_IDS = ["applicant_id", "application_id"]
_ORDER = ["time", "received", "application_id", "recent"]


def _moments(loans: DataFrame) -> DataFrame:
    """Receipts, ends of a year after a receipt, and moments of application (``received`` = 0), by applicant and time.

    ``first`` counts an application once, ``recent`` adds it while its last receipt is at most a year old.
    ``own_first`` and ``own_recent`` are these sums before the moment for the same application.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount")).alias("amount")
    known = loans.select(*_IDS, "received_at", "applied_at", amount).distinct()
    receipts = Window.partitionBy(*_IDS).orderBy("received_at")
    known = known.withColumns({"before": F.lag("received_at").over(receipts), "after": F.lead("received_at").over(receipts)})
    tagged = lambda value: F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("value"), "application_id"))

    def moment(time: Column, received: int, first: Column, recent: Column, known: bool = False) -> Column:
        values = {name: F.when(F.lit(known), tagged(value)) for name, value in (("applied", "applied_at"), ("amount", "amount"))}
        fields = {"time": time, "received": F.lit(received), "first": first.cast("long"), "recent": recent.cast("long"), **values}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    renewed = F.expr("before IS NULL OR before + INTERVAL 365 DAYS < received_at")
    lapse = F.expr("CASE WHEN after IS NULL OR after > received_at + INTERVAL 365 DAYS THEN received_at + INTERVAL 365 DAYS END")
    moments = F.array(
        moment(F.col("received_at"), 1, F.col("before").isNull(), renewed, known=True),
        moment(lapse, 1, F.lit(0), F.lit(-1)),
        moment(F.col("applied_at"), 0, F.lit(0), F.lit(0)),
    )
    rows = known.select(*_IDS, F.inline(moments)).dropna(subset=[*_IDS, "time"])
    own = Window.partitionBy(*_IDS).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({f"own_{name}": F.sum(name).over(own) for name in ("first", "recent")})


def _before(rows: DataFrame, sums: dict[str, Column], maxima: dict[str, Column]) -> DataFrame:
    """Add sums and maxima over the applicant's earlier rows."""
    earlier = Window.partitionBy("applicant_id").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    totals = {name: F.coalesce(F.sum(value).over(earlier), F.lit(0)) for name, value in sums.items()}
    return rows.withColumns(totals | {name: F.max(value).over(earlier) for name, value in maxima.items()})


def _before_by_week(rows: DataFrame, sums: dict[str, Column], maxima: dict[str, Column]) -> DataFrame:
    """The same as :func:`_before` for rows with their ``week``, each of which may be another task's."""
    values = {**sums, **maxima}
    total = lambda name: F.sum if name in sums else F.max
    joined = lambda name, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)) if name in sums else F.greatest(a, b)
    rows = rows.withColumns({f"of_{name}": value for name, value in values.items()})
    weeks = rows.groupBy("applicant_id", "week").agg(*(total(name)(f"of_{name}").alias(f"week_{name}") for name in values))
    past = Window.partitionBy("applicant_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select("applicant_id", "week", *(total(name)(f"week_{name}").over(past).alias(f"past_{name}") for name in values))
    inside = Window.partitionBy("applicant_id", "week").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"in_{name}": total(name)(f"of_{name}").over(inside) for name in values}).join(weeks, ["applicant_id", "week"])
    rows = rows.withColumns({name: joined(name, F.col(f"in_{name}"), F.col(f"past_{name}")) for name in values})
    return rows.drop(*(f"{part}_{name}" for name in values for part in ("of", "in", "past")))


def _features(rows: DataFrame, before: Callable[..., DataFrame]) -> DataFrame:
    """Features of every moment of application among ``rows``."""
    names = ("applied", "amount")
    rows = before(rows, {"n": F.col("first"), "n_year": F.col("recent")}, {f"top_{name}": F.col(name) for name in names})
    # The largest value of another application than the one that holds the top: whatever was below the top when
    # it came, or was the top until then.
    other = lambda name: F.col(f"{name}.application_id") != F.col(f"top_{name}.application_id")
    below = {f"next_{name}": F.when(other(name), F.least(name, f"top_{name}")) for name in names}
    rows = before(rows, {}, below).where("received = 0")
    of_others = lambda name: F.when(F.col(f"top_{name}.application_id") != F.col("application_id"), F.col(f"top_{name}")).otherwise(F.col(f"next_{name}"))["value"]
    return rows.select(
        *_IDS,
        F.col("time").alias("applied_at"),
        (F.col("n") - F.col("own_first")).alias("n_earlier"),
        (F.col("n_year") - F.col("own_recent")).alias("n_earlier_year"),
        of_others("applied").alias("last_applied_at"),
        of_others("amount").alias("max_amount_earlier"),
    ).distinct()


def with_applicant_history(loans: DataFrame) -> DataFrame:
    """``loans`` with features of the applicant's other applications received before ``applied_at``.

    ``n_earlier`` counts them and ``n_earlier_year`` those received in the 365 days before; ``last_applied_at`` is
    the latest date of application among them and ``max_amount_earlier`` the largest amount (NaN is ignored). Nothing
    received later has an influence, nor has any outcome. An application is counted once however often it was
    received. Without a history the counts are 0 and the others null; so it is for rows that lack an id or the date.
    """
    given = loans.select(*_IDS, "received_at", "applied_at", "amount").dropna(subset=_IDS)
    large = materialize(given.groupBy("applicant_id").count().where(F.col("count") > MANY_ROWS), "large-applicants")
    none_large = large.isEmpty()
    rest = given if none_large else given.join(large, "applicant_id", "left_anti")
    features = _features(_moments(rest.repartition("applicant_id")), _before)
    if not none_large:
        week = F.floor(F.unix_date(F.col("time").cast("date")) / 7)
        rows = _moments(given.join(large, "applicant_id", "left_semi")).withColumn("week", week)
        features = features.union(_features(materialize(rows, "applicant-moments"), _before_by_week))
    # There are as many features as loans, too many to send to every task.
    found = loans.join(features.hint("merge"), [*_IDS, "applied_at"], "left").fillna(0, ["n_earlier", "n_earlier_year"])
    return found.select(*loans.columns, *features.columns[3:])


def applicant_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit application with its applicant's history as of the day it was made."""
    return with_applicant_history(applications(spark, folder))
