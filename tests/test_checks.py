"""Consistency checks against brute-force counts in Python."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stratiform.plans.checks import column_roundtrip_report, group_spread, multiset_difference


def test_group_spread_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(40), rng.choice(["train", "val", "test"])) for _ in range(300)]
    rows += [(999, "train")] * 50  # one large group, all in one set
    df = spark.createDataFrame(rows, "g bigint, split string")
    got = group_spread(df, F.col("g")).collect()[0]
    sets = defaultdict(list)
    for g, s in rows:
        sets[g].append(s)
    multi = {g: v for g, v in sets.items() if len(v) > 1}
    spread = {g: v for g, v in multi.items() if len(set(v)) > 1}
    assert tuple(got) == (
        len(multi),
        sum(len(v) for v in multi.values()),
        len(spread),
        sum(len(v) for v in spread.values()),
    )


def test_multiset_difference_brute_force(spark):
    a_rows = [(i % 7, None if i % 5 == 0 else f"t{i % 3}") for i in range(60)]
    b_rows = a_rows[5:] + a_rows[:3] + [(100, "new")]
    a = spark.createDataFrame(a_rows, "k bigint, t string")
    b = spark.createDataFrame(b_rows, "k bigint, t string")
    ca, cb = Counter(a_rows), Counter(b_rows)
    missing = sum(max(ca[r] - cb[r], 0) for r in ca)
    extra = sum(cb[r] for r in cb if r not in ca)
    multi = sum(max(cb[r] - ca[r], 0) for r in cb if r in ca)
    assert tuple(multiset_difference(a, b).collect()[0]) == (60, len(b_rows), missing, extra, multi)
    assert tuple(multiset_difference(a, a.repartition(3)).collect()[0]) == (60, 60, 0, 0, 0)


def test_column_roundtrip_report_counts_changed_values(spark):
    # Made-up values: padding that a careless reader would trim, and an empty string vs null.
    written = spark.createDataFrame([(1, " a "), (2, ""), (3, None), (4, "b")], "k bigint, t string")
    read = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "b")], "k bigint, t string")
    rows = {r["column_name"]: tuple(r)[1:] for r in column_roundtrip_report(written, read).collect()}
    assert rows == {"k": (4, 4, 0), "t": (4, 4, 2)}
