"""Reports against pandas on tables with nulls and repeated rows."""

import pandas as pd
import pytest

from stratiform.operators import profile


@pytest.fixture(scope="module")
def odd_apps(spark, data_dir):
    df = spark.read.parquet(str(data_dir / "odd" / "credit_applications.parquet"))
    return df, df.toPandas()


def test_class_distribution_matches_pandas(odd_apps):
    df, pdf = odd_apps
    got = [(r["label"], r["n"], r["share"]) for r in profile.class_distribution(df, "home_status").collect()]
    counts = pdf["home_status"].dropna().value_counts()
    want = sorted(((k, int(v), v / counts.sum()) for k, v in counts.items()), key=lambda t: (-t[1], t[0]))
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(abs(x[2] - y[2]) < 1e-15 for x, y in zip(got, want))


def test_grouped_distribution_matches_pandas(odd_apps):
    df, pdf = odd_apps
    got = {
        (r["grade"], r["label"]): (r["n"], r["n_group"])
        for r in profile.grouped_class_distribution(df, ["grade"], "purpose").collect()
    }
    want = {}
    for grade, group in pdf.groupby("grade"):
        for label, n in group["purpose"].dropna().value_counts().items():
            want[(grade, label)] = (int(n), len(group))
    assert got == want


def test_table_shape_counts_every_row(odd_apps):
    df, pdf = odd_apps
    assert tuple(profile.table_shape(df).collect()[0]) == (len(pdf), len(pdf.columns))


def test_label_share_by_period_matches_pandas(odd_apps):
    df, pdf = odd_apps
    got = {r["month"]: (r["n"], r["n_default"]) for r in profile.label_share_by_period(df, "applied_at", "loan_status").collect()}
    labelled = pdf[pdf["loan_status"].notna()]
    months = pd.to_datetime(labelled["applied_at"]).dt.strftime("%Y-%m")
    want = {
        m: (len(g), int((g["loan_status"] == 1).sum())) for m, g in labelled.groupby(months)
    }
    assert got == want
