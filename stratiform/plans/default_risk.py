"""Jobs around the default model: train it on the loan book, score with it, evaluate it, decide by it.

The model is fitted on the train set of the 64/16/20 split only and saved with its preprocessing. Every other
job loads a saved model. Without a ``model_path``, a job first trains one into a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.csv_text import fits_type
from stratiform.operators.default_model import FEATURES, PLAUSIBLE, fit_default_model, fit_preprocessor, with_default_score
from stratiform.operators.profile import split_order
from stratiform.operators.ranking import area_under_roc, score_distribution
from stratiform.plans.loan_book import LABEL, applications, applications_split
from stratiform.plans.extracts import extract_records
from stratiform.sources.csv_load import load_records
from stratiform.sources.scratch import fresh_path, materialize

LOSS_PER_DEFAULT = 5.0
"""What an approved loan that defaults costs, in profits of a loan that is repaid."""
REVIEW_PERCENT = 10
"""Share of applications that officers can look at."""


def _loan_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The split applications with what the model needs; written out, since training reads them many times."""
    labelled = applications_split(spark, folder).select("application_id", LABEL, "split", *FEATURES)
    return materialize(labelled, "loan-sets")


def _trained(loans: DataFrame, model_path: str | None) -> PipelineModel:
    """The model saved at ``model_path``, or one that is fitted, saved and loaded now."""
    if model_path is None:
        model_path = fresh_path(loans.sparkSession, "default-model")
        fit_default_model(loans.where("split = 'train'"), LABEL).save(model_path)
    return PipelineModel.load(model_path)


def _scored_loans(spark: SparkSession, folder: str, model_path: str | None) -> DataFrame:
    loans = _loan_sets(spark, folder)
    scored = with_default_score(_trained(loans, model_path), loans)
    return scored.select("application_id", LABEL, "split", "score")


def train_baseline(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the model, save it to ``model_path`` and report how well it ranks each set: (split, n, auc)."""
    loans = _loan_sets(spark, folder)
    model_path = model_path or fresh_path(spark, "default-model")
    fit_default_model(loans.where("split = 'train'"), LABEL).save(model_path)
    scored = materialize(with_default_score(PipelineModel.load(model_path), loans).select("split", LABEL, "score"), "scores")
    sizes = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return sizes.join(area_under_roc(scored, "score", LABEL, ["split"]), "split").orderBy(split_order(F.col("split")))


def fit_loan_preprocessor(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the preprocessing on the train set, save it, and show what it made of every application.

    Returns application_id, split and the model's ``features`` as an array, computed by the saved copy.
    """
    from pyspark.ml.functions import vector_to_array

    loans = _loan_sets(spark, folder)
    path = path or fresh_path(spark, "preprocessor")
    fit_preprocessor(loans.where("split = 'train'")).save(path)
    rows = PipelineModel.load(path).transform(loans)
    return rows.select("application_id", "split", vector_to_array("features").alias("features"))


def score_applications(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every application's modelled probability of default: (application_id, loan_status, split, score)."""
    return _scored_loans(spark, folder, model_path)


def evaluate_baseline(spark: SparkSession, folder: str, model_path: str | None = None, path: str | None = None) -> DataFrame:
    """Metrics on validation and test rows, stored at ``path`` and read back.

    Per split: ``n``, ``default_rate``, ``mean_score`` (equal to it if the model is calibrated), ``auc``,
    ``log_loss`` and ``brier`` (mean squared error of the probability).
    """
    scored = materialize(_scored_loans(spark, folder, model_path).where("split <> 'train'"), "scores")
    chance = F.when(F.col(LABEL) == 1, F.col("score")).otherwise(1 - F.col("score"))
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(LABEL).alias("default_rate"),
        F.avg("score").alias("mean_score"),
        F.avg(-F.ln(F.greatest(chance, F.lit(1e-15)))).alias("log_loss"),
        F.avg((1 - chance) * (1 - chance)).alias("brier"),
    )
    path = path or fresh_path(spark, "baseline-metrics")
    metrics.join(area_under_roc(scored, "score", LABEL, ["split"]), "split").write.parquet(path)
    columns = ("split", "n", "default_rate", "mean_score", "auc", "log_loss", "brier")
    return spark.read.parquet(path).select(*columns).orderBy(split_order(F.col("split")))


def score_extracts(spark: SparkSession, folder: str, model_path: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Score the records of the delivered CSV extracts: (file_name, line_no, application_id, score).

    Records with surplus fields are not scored; they go to ``quarantine`` (Parquet) with file, line and raw text.
    Fields that don't hold the number they should count as missing.
    """
    loaded = load_records(extract_records(spark, folder), on_surplus="quarantine", provenance=True)
    loaded.rejected.write.parquet(quarantine or fresh_path(spark, "extract-quarantine"))

    def feature(name: str):
        value = F.col(f"`{name}`")
        if name in PLAUSIBLE and loaded.types[name] == "string":
            value = F.when(fits_type(value, "double"), value)
        return (value.try_cast("double") if name in PLAUSIBLE else value.cast("string")).alias(name)

    records = loaded.table.select(
        F.col("source_file").alias("file_name"),
        F.col("source_line").alias("line_no"),
        F.col("application_id").try_cast("bigint").alias("application_id"),
        *map(feature, FEATURES),
    )
    model = PipelineModel.load(model_path) if model_path else _trained(_loan_sets(spark, folder), None)
    return with_default_score(model, records).select("file_name", "line_no", "application_id", "score")


def approval_rate_tradeoff(spark: SparkSession, folder: str, model_path: str | None = None, step: int = 5) -> DataFrame:
    """What default rate each approval rate brings, with cut-offs taken from the validation rows.

    Per ``approve_pct`` (every ``step`` percent) and split: ``cutoff``, the lowest validation score that approves
    that share of validation rows, and how many rows of the split it approves and how many of those default.
    """
    scored = materialize(_scored_loans(spark, folder, model_path).where("split <> 'train'"), "scores")
    validation = score_distribution(scored.where("split = 'val'"), "score", LABEL, ["split"])
    reached = F.col("positives") + F.col("negatives") + F.col("positives_below") + F.col("negatives_below")
    shares = range(step, 101, step)
    total = scored.where("split = 'val'").count()
    found = validation.agg(*(F.min(F.when(reached * 100 >= share * total, F.col("score"))).alias(str(share)) for share in shares)).first()
    cutoffs = F.array(*(F.struct(F.lit(share).cast("bigint").alias("approve_pct"), F.lit(found[str(share)]).cast("double").alias("cutoff")) for share in shares))
    approved = F.col("score") <= F.col("at.cutoff")
    rates = scored.select("split", LABEL, "score", F.explode(cutoffs).alias("at")).groupBy("at", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(approved).alias("n_approved"),
        F.count_if(approved & (F.col(LABEL) == 1)).alias("n_default"),
    )
    rate = F.try_divide("n_default", "n_approved").alias("default_rate")
    return rates.select("at.approve_pct", "split", "at.cutoff", "n_rows", "n_approved", "n_default", rate).orderBy("approve_pct", split_order(F.col("split")))


def risk_decisions(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    loss_per_default: float = LOSS_PER_DEFAULT,
    review_percent: float = REVIEW_PERCENT,
) -> DataFrame:
    """Approve, review or decline every application: (application_id, split, score, decision, reason).

    The dividing score is the one that would have earned most on the validation rows, if a repaid loan brings 1
    and a default costs ``loss_per_default``. Applications next to it, as many on either side as make up
    ``review_percent`` of the validation rows, are for an officer to decide. Equal scores are decided alike.
    """
    scored = materialize(_scored_loans(spark, folder, model_path), "scores")
    steps = score_distribution(scored.where("split = 'val'"), "score", LABEL, ["split"])
    defaults, repaid = F.col("positives") + F.col("positives_below"), F.col("negatives") + F.col("negatives_below")
    steps = materialize(steps.select("score", (defaults + repaid).alias("rank"), (repaid - loss_per_default * defaults).alias("gain")), "gains")
    best = steps.agg(F.max("rank").alias("rows"), F.max_by(F.struct("score", "rank"), F.struct("gain", "score")).alias("at"), F.max("gain").alias("gain")).first()
    if best["rows"] is None:
        raise ValueError("there are no validation rows to find the dividing score on")
    rank = best["at"]["rank"] if best["gain"] > 0 else 0
    margin = best["rows"] * review_percent / 200
    limits = steps.agg(F.max(F.when(F.col("rank") <= rank - margin, F.col("score"))).alias("low"), F.max(F.when(F.col("rank") <= rank + margin, F.col("score"))).alias("high")).first()
    low, high = (F.lit(-1.0 if limit is None else limit) for limit in limits)
    decision = F.when(F.col("score") <= low, "approve").when(F.col("score") <= high, "review").otherwise("decline")
    reason = (
        F.when(F.col("score") <= low, "expected profit exceeds expected loss")
        .when(F.col("score") <= high, "expected profit and loss are close")
        .otherwise("expected loss exceeds expected profit")
    )
    return scored.select("application_id", "split", "score", decision.alias("decision"), reason.alias("reason"))


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the model for each year on what was known before it, and test it on that year's applications.

    Per year of application but the first: ``n_train``, ``n_test``, ``default_rate`` and ``mean_score`` of the test
    rows, and ``auc``. Rows received before the year are for training, those applied for in it and received
    since then for the test. Without both classes to learn from, ``mean_score`` and ``auc`` are null.
    """
    loans = applications(spark, folder).select(F.year("applied_at").alias("year"), F.year("received_at").alias("received"), LABEL, *FEATURES)
    loans = materialize(loans, "dated-loans")
    years = sorted(row["year"] for row in loans.select("year").distinct().collect())[1:]
    columns = "year long, n_train long, n_test long, default_rate double, mean_score double, auc double"
    report = []
    for year in years:
        train, test = loans.where(F.col("received") < year), loans.where((F.col("year") == year) & (F.col("received") >= year))
        known = train.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(LABEL).alias("classes")).first()
        tested = test.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("rate")).first()
        if not tested["n"]:
            continue
        mean = auc = None
        if known["classes"] == 2:
            scored = materialize(with_default_score(fit_default_model(train, LABEL), test).select("year", LABEL, "score"), "scores")
            mean = scored.agg(F.avg("score")).first()[0]
            auc = area_under_roc(scored, "score", LABEL, ["year"]).first()["auc"]
        report.append((year, known["n"], tested["n"], tested["rate"], mean, auc))
    return spark.createDataFrame(report, columns)
