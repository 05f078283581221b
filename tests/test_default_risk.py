"""The default model: learned from train rows only, saved whole, and ranked exactly."""

import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stratiform.operators.default_model import fit_default_model, fit_preprocessor, with_default_score
from stratiform.operators.ranking import area_under_roc
from stratiform.plans import default_risk

TYPES = (
    "applicant_age long, annual_income double, employment_years double, amount double, rate_pct double, income_share double,"
    " history_years long, home_status string, purpose string, grade string, prior_default string, loan_status long"
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def model_path(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "baseline")
    report = {r["split"]: r for r in default_risk.train_baseline(spark, folder, path).collect()}
    assert list(report) == ["train", "val", "test"]
    assert report["test"]["auc"] >= 0.70 and abs(report["test"]["auc"] - report["val"]["auc"]) <= 0.05
    return path


def made_up_loans(spark):
    draw = random.Random(1)
    rows = []
    for i in range(200):
        grade = draw.choice("ABC")
        rows.append((30 + i % 40, 4e4, 3.0, 5e3, None if i % 9 == 0 else 9.5, 0.1, 5, draw.choice([" rent", "OWN", None]), "CAR", grade, "N", int(draw.random() < "ABC".index(grade) / 3)))
    return spark.createDataFrame(rows, TYPES)


def test_area_under_roc_equals_all_pairs(spark):
    draw = random.Random(2)
    rows = [(g, draw.choice([0.0, 0.2, 0.5, 0.51, draw.random(), 1.0]), int(draw.random() < 0.3)) for g in "ab" for _ in range(150)]
    rows.append(("c", 0.5, 1))
    found = {r["g"]: r["auc"] for r in area_under_roc(spark.createDataFrame(rows, "g string, s double, y int"), "s", "y", ["g"]).collect()}
    for group in "ab":
        good = [s for g, s, y in rows if g == group and y]
        bad = [s for g, s, y in rows if g == group and not y]
        wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
        assert found[group] == pytest.approx(wins / len(good) / len(bad), abs=1e-12)
    assert found["c"] is None


def test_odd_values_are_scored_and_variants_score_alike(spark):
    model = fit_default_model(made_up_loans(spark), "loan_status")
    plain = [35, 4e4, 3.0, 5e3, 9.5, 0.1, 5, "RENT", "CAR", "B", "N", None]
    variants = [plain, [*plain[:7], " rent ", "car", "b ", "n", 1]]
    odd = [[None] * 12, [999, float("inf"), float("nan"), -1.0, None, 0.1, 5, "", "new purpose", "Z", "?", None]]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(variants + odd)], "id int, " + TYPES)
    scores = [r["score"] for r in with_default_score(model, rows).orderBy("id").collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)


def test_preprocessing_learns_from_its_rows_and_survives_saving(spark, tmp_path):
    train = made_up_loans(spark)
    fit_preprocessor(train).save(str(tmp_path / "p"))
    loaded = PipelineModel.load(str(tmp_path / "p"))
    other = train.withColumn("rate_pct", F.lit(None).cast("double")).withColumn("home_status", F.lit("new"))
    assert {r[0] for r in loaded.transform(other).select("number_rate_pct").distinct().collect()} == {9.5}
    assert loaded.transform(other).select("features").first()[0].size == loaded.transform(train).select("features").first()[0].size


def test_saved_model_scores_every_application_again(spark, folder, model_path):
    first = default_risk.score_applications(spark, folder, model_path)
    again = default_risk.score_applications(spark, folder, model_path)
    assert first.exceptAll(again).count() == 0
    loans = spark.read.parquet(f"{folder}/credit_applications.parquet")
    assert first.count() == loans.count()
    metrics = {r["split"]: r for r in default_risk.evaluate_baseline(spark, folder, model_path).collect()}
    assert list(metrics) == ["val", "test"]
    assert all(abs(r["mean_score"] - r["default_rate"]) < 0.03 for r in metrics.values())


def test_extract_records_are_all_scored(spark, folder, model_path, tmp_path):
    found = default_risk.score_extracts(spark, folder, model_path, str(tmp_path / "aside")).collect()
    assert len({(r["file_name"], r["line_no"]) for r in found}) == len(found)
    assert all(0 <= r["score"] <= 1 for r in found)
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert aside and all(r["raw_text"] for r in aside)


def test_cutoffs_come_from_validation_scores(spark, folder, model_path):
    rows = [(r["split"], r["score"], r["loan_status"]) for r in default_risk.score_applications(spark, folder, model_path).collect()]
    val = sorted(s for split, s, _ in rows if split == "val")
    for r in default_risk.approval_rate_tradeoff(spark, folder, model_path, step=20).collect():
        cutoff = min(s for i, s in enumerate(val, 1) if 100 * sum(x <= s for x in val[i - 1 :]) + 100 * (i - 1) >= r["approve_pct"] * len(val))
        approved = [y for split, s, y in rows if split == r["split"] and s <= cutoff]
        assert (r["cutoff"], r["n_approved"], r["n_default"]) == (cutoff, len(approved), sum(approved))


def test_each_application_has_one_decision(spark, folder, model_path):
    rows = default_risk.risk_decisions(spark, folder, model_path).collect()
    highest = {d: max(r["score"] for r in rows if r["decision"] == d) for d in ("approve", "review", "decline")}
    assert highest["approve"] < highest["review"] < highest["decline"]
    val = Counter(r["decision"] for r in rows if r["split"] == "val")
    assert abs(val["review"] / sum(val.values()) - 0.1) < 0.01
    assert len(rows) == spark.read.parquet(f"{folder}/credit_applications.parquet").count()


def test_backtest_learns_from_earlier_years_only(spark, folder):
    rows = default_risk.yearly_backtest(spark, folder).collect()
    loans = [(r[0].year, r[1].year) for r in spark.read.parquet(f"{folder}/credit_applications.parquet").select("applied_at", "received_at").collect()]
    assert [r["year"] for r in rows] == list(range(2020, 2025))
    for r in rows:
        assert r["n_train"] == sum(received < r["year"] for _, received in loans)
        assert r["n_test"] == sum(applied == r["year"] <= received for applied, received in loans)
        assert r["auc"] >= 0.70 and abs(r["mean_score"] - r["default_rate"]) < 0.05
