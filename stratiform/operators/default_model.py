"""A logistic regression for loan defaults, with the preprocessing it was fitted with.

Both are one ``pyspark.ml`` pipeline, so they are saved, loaded and applied together. Scoring a row uses nothing
but the row and the fitted pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAUSIBLE = {
    "applicant_age": (16, 110),
    "annual_income": (1, 5_000_000),
    "employment_years": (0, 80),
    "amount": (1, 10_000_000),
    "rate_pct": (0, 100),
    "income_share": (0, 10),
    "history_years": (0, 80),
}
"""Numeric features, with the values taken for real; others count as missing."""

LOGARITHMIC = ("annual_income", "amount")
CATEGORIES = ("home_status", "purpose", "grade", "prior_default")
"""Text features; case and outer spaces don't matter."""

FEATURES = (*PLAUSIBLE, *CATEGORIES)


def _plausible(name: str) -> str:
    low, high = PLAUSIBLE[name]
    value = f"TRY_CAST(`{name}` AS DOUBLE)"
    value = f"CASE WHEN {value} BETWEEN {low} AND {high} THEN {value} END"
    return f"ln({value})" if name in LOGARITHMIC else value


def fit_preprocessor(train: DataFrame) -> PipelineModel:
    """Learn medians and categories from ``train`` and return the pipeline that adds the vector ``features``.

    A missing number becomes the median and sets a flag of its own. A missing text is a category, and so are
    all texts that ``train`` lacks. A column without any number gets 0 throughout.
    """
    middle = train.agg(*(F.percentile_approx(F.expr(_plausible(name)), 0.5).alias(name) for name in PLAUSIBLE)).first()
    numbers = [f"coalesce({_plausible(name)}, {float(middle[name] or 0)!r}D) AS `number_{name}`" for name in PLAUSIBLE]
    flags = [f"CAST(({_plausible(name)}) IS NULL AS DOUBLE) AS `missing_{name}`" for name in PLAUSIBLE]
    texts = [f"coalesce(nullif(upper(trim(`{name}`)), ''), '(none)') AS `text_{name}`" for name in CATEGORIES]
    columns = lambda kind: [f"{kind}_{name}" for name in CATEGORIES]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join([*numbers, *flags, *texts])} FROM __THIS__"),
        StringIndexer(inputCols=columns("text"), outputCols=columns("index"), handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=columns("index"), outputCols=columns("flags"), handleInvalid="keep", dropLast=False),
        VectorAssembler(
            inputCols=[f"{kind}_{name}" for name in PLAUSIBLE for kind in ("number", "missing")] + columns("flags"),
            outputCol="features",
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_default_model(train: DataFrame, label: str) -> PipelineModel:
    """Fit preprocessing and logistic regression on ``train``; ``label`` is 1 for a default and 0 otherwise."""
    preprocessor = fit_preprocessor(train)
    regression = LogisticRegression(labelCol=label, featuresCol="features", regParam=1e-4, maxIter=100)
    fitted = regression.fit(preprocessor.transform(train).select("features", label))
    return PipelineModel([*preprocessor.stages, fitted])


def with_default_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``score``, the modelled probability of default; every row gets one."""
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*(f"`{name}`" for name in rows.columns), "score")
