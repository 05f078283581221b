"""Exact, repeatable stratified splits of a DataFrame.

How rows are assigned, at any scale:

1. One small aggregation counts the rows of each class. The driver turns the
   counts into per-class quotas (:mod:`stratiform.operators.quotas`). Beyond
   200,000 classes, counts and quotas stay in Spark tables instead, and rows are
   ranked there (:mod:`stratiform.operators.class_quotas`), with the same result.
2. Every row has a seeded *position* (:mod:`stratiform.functions.ordering`).
   Within a class the first ``n_test`` positions are test, the next ``n_val``
   validation and the rest train. Only the position at each cut is needed: it
   is found by counting rows per position prefix (4,096-way per level, refining
   only the buckets that hold a cut) until a bucket is small, then ranking the
   distinct positions of that bucket exactly.
3. The split of every row then follows from comparing its position with the
   cut positions of its class, a broadcast of one row per class. The payload
   is never shuffled or sorted, so a dominant class or a huge table costs one
   extra narrow scan per refinement level, not a sort of the class.

Exact copies of a row share one position. If a cut falls inside a group of
copies, the group is counted and exactly the right number goes to each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.functions.ordering import HASH_LEN, position_column, row_digest, uniform_draw
from stratiform.operators.class_quotas import assign_by_class_table, with_held
from stratiform.operators.copies import number_copies
from stratiform.operators.quotas import (
    SplitQuota,
    check_fraction,
    check_ratios,
    holdout_quotas,
    quota_cuts,
    relative_val_fraction,
    split_quotas,
)
from stratiform.sources.scratch import materialize

SPLIT_COLUMN = "split"
SPLIT_NAMES = ("train", "val", "test")
# Up to this many classes, their counts are held on the driver and broadcast; more stay in Spark tables.
BROADCAST_CLASSES = 200_000
# A cut bucket is ranked exactly once it holds at most this many rows.
DEFAULT_EXACT_ROWS = 65_536
PREFIX_STEP = 3  # hex digits per refinement level: 4,096 buckets

_LBL = "__strat_label"
_POS = "__strat_pos"
_PFX = "__strat_prefix"
_BKT = "__strat_bucket"
_CUM = "__strat_cum"
_OFF = "__strat_offset"
_RANK = "__strat_rank"
_SAME = "__strat_same"
_STRADDLE = "__straddle"


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def check_split_input(df: DataFrame, label: str, key: str | None = None) -> None:
    """Refuse a missing label or key column, a nested label, or an existing split column."""
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is not a column of the input {df.columns}")
    if key is not None and key not in df.columns:
        raise ValueError(f"key column {key!r} is not a column of the input {df.columns}")
    if SPLIT_COLUMN in df.columns:
        raise ValueError(f"the input already has a {SPLIT_COLUMN!r} column, which would be overwritten")
    if isinstance(df.schema[label].dataType, (T.ArrayType, T.MapType, T.StructType)):
        raise ValueError(f"label column {label!r} must have an atomic type")


def class_count_frame(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (nulls included) as a DataFrame; reads only the label column."""
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is not a column of the input {df.columns}")
    return df.groupBy(_quoted(label).alias(_LBL)).agg(F.count(F.lit(1)).alias("n"))


def class_counts(df: DataFrame, label: str, limit: int | None = None) -> dict | None:
    """Rows per label value, collected to the driver: one number per class; None for more than ``limit`` classes.

    Raises ``ValueError`` for a missing label column or a null or NaN label.
    """
    counts = {}
    for row in class_count_frame(df, label).toLocalIterator():
        value = row[_LBL]
        if value is None:
            raise ValueError(f"label column {label!r} has {row['n']} null value(s)")
        if isinstance(value, float) and value != value:
            raise ValueError(f"label column {label!r} has NaN values")
        counts[value] = int(row["n"])
        if limit is not None and len(counts) > limit:
            return None
    return counts


def class_table(df: DataFrame, label: str) -> DataFrame:
    """The class counts (label, n) as a stored table, for more classes than the driver should hold."""
    counts = materialize(class_count_frame(df, label).withColumnRenamed(_LBL, "label"), "class-counts")
    missing = F.col("label").isNull()
    if isinstance(df.schema[label].dataType, (T.DoubleType, T.FloatType)):
        missing |= F.isnan("label")
    if not counts.where(missing).isEmpty():
        raise ValueError(f"label column {label!r} has null or NaN values")
    return counts


def check_key_values(df: DataFrame, key: str | None) -> None:
    """Refuse null keys, which would not tell rows apart."""
    if key is not None and not df.where(_quoted(key).isNull()).isEmpty():
        raise ValueError(f"key column {key!r} has null values")


def _small_frame(df: DataFrame, label: str, rows: list, fields: list[T.StructField]) -> DataFrame:
    """One row per class or cut; broadcast in joins unless there are very many."""
    schema = T.StructType([T.StructField(_LBL, df.schema[label].dataType, False), *fields])
    frame = df.sparkSession.createDataFrame(rows, schema)
    return F.broadcast(frame) if len(rows) <= BROADCAST_CLASSES else frame


def locate_cut_positions(
    data: DataFrame,
    label_frame_source: DataFrame,
    label: str,
    targets: dict,
    class_sizes: dict,
    exact_rows: int = DEFAULT_EXACT_ROWS,
) -> dict:
    """Find, per class, the position holding each wanted rank.

    ``data`` has the columns ``_LBL`` and ``_POS``; ``targets`` maps a label to
    the 1-based ranks wanted. Returns ``{(label, rank): (position, offset, count)}``
    where ``offset`` rows of the class sort before the position and ``count``
    rows share it.
    """
    # Per target: current bucket prefix, rows of the class before the bucket, bucket size.
    state = {
        (lbl, r): ("", 0, class_sizes[lbl]) for lbl, ranks in targets.items() for r in ranks
    }
    if not state:
        return {}
    # A bucket that stops shrinking is dominated by copies of one row; the
    # exact step counts distinct positions, so it needs no further levels.
    settled: set = set()
    prefix_len = 0
    while prefix_len < HASH_LEN:
        big = {k: v for k, v in state.items() if v[2] > exact_rows and k not in settled}
        if not big:
            break
        new_len = min(prefix_len + PREFIX_STEP, HASH_LEN)
        groups = sorted({(k[0], v[0]) for k, v in big.items()}, key=repr)
        group_df = _small_frame(
            label_frame_source, label, [list(g) for g in groups],
            [T.StructField(_PFX, T.StringType(), False)],
        )
        rows = data.join(
            group_df,
            (data[_LBL] == group_df[_LBL])
            & (F.substring(data[_POS], 1, prefix_len) == group_df[_PFX]),
            "left_semi",
        )
        agg = rows.groupBy(_LBL, F.substring(_POS, 1, new_len).alias(_BKT)).agg(
            F.count(F.lit(1)).alias("n")
        )
        w = Window.partitionBy(_LBL, F.substring(_BKT, 1, prefix_len)).orderBy(_BKT)
        agg = agg.withColumn(_CUM, F.sum("n").over(w) - F.col("n")).withColumn(
            _PFX, F.substring(_BKT, 1, prefix_len)
        )
        target_df = _small_frame(
            label_frame_source, label,
            [[k[0], v[0], v[1], k[1]] for k, v in big.items()],
            [
                T.StructField(_PFX, T.StringType(), False),
                T.StructField(_OFF, T.LongType(), False),
                T.StructField(_RANK, T.LongType(), False),
            ],
        )
        hits = (
            agg.join(target_df, [_LBL, _PFX])
            .where(
                (F.col(_OFF) + F.col(_CUM) < F.col(_RANK))
                & (F.col(_RANK) <= F.col(_OFF) + F.col(_CUM) + F.col("n"))
            )
            .select(_LBL, _RANK, _BKT, (F.col(_OFF) + F.col(_CUM)).alias(_OFF), "n")
            .collect()
        )
        for row in hits:
            k = (row[_LBL], row[_RANK])
            size = int(row["n"])
            if prefix_len > 0 and 2 * size > state[k][2]:
                settled.add(k)
            state[k] = (row[_BKT], int(row[_OFF]), size)
        prefix_len = new_len

    # Exact step: rank the distinct positions inside each cut bucket.
    groups = sorted({(k[0], v[0]) for k, v in state.items()}, key=repr)
    group_df = _small_frame(
        label_frame_source, label, [list(g) for g in groups],
        [T.StructField(_PFX, T.StringType(), False)],
    )
    rows = data.join(
        group_df,
        (data[_LBL] == group_df[_LBL])
        & (F.substring(data[_POS], 1, F.length(group_df[_PFX])) == group_df[_PFX]),
        "inner",
    ).select(data[_LBL], data[_POS], group_df[_PFX])
    agg = rows.groupBy(_LBL, _PFX, _POS).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(_LBL, _PFX).orderBy(_POS)
    agg = agg.withColumn(_CUM, F.sum("n").over(w) - F.col("n"))
    target_df = _small_frame(
        label_frame_source, label,
        [[k[0], v[0], v[1], k[1]] for k, v in state.items()],
        [
            T.StructField(_PFX, T.StringType(), False),
            T.StructField(_OFF, T.LongType(), False),
            T.StructField(_RANK, T.LongType(), False),
        ],
    )
    hits = (
        agg.join(target_df, [_LBL, _PFX])
        .where(
            (F.col(_OFF) + F.col(_CUM) < F.col(_RANK))
            & (F.col(_RANK) <= F.col(_OFF) + F.col(_CUM) + F.col("n"))
        )
        .select(_LBL, _RANK, _POS, (F.col(_OFF) + F.col(_CUM)).alias(_OFF), "n")
        .collect()
    )
    found = {(row[_LBL], row[_RANK]): (row[_POS], int(row[_OFF]), int(row["n"])) for row in hits}
    missing = set(state) - set(found)
    if missing:
        raise RuntimeError(
            f"could not locate ranks {sorted(missing, key=repr)[:5]}; the input changed between scans"
        )
    return found


def _split_of_rank(rank: int, cuts: Sequence[int], names: Sequence[str], default: str) -> str:
    for cut, name in zip(cuts, names):
        if rank <= cut:
            return name
    return default


def assign_by_cuts(
    df: DataFrame,
    label: str,
    cuts: dict,
    names: Sequence[str],
    default: str,
    seed: int,
    key: str | None = None,
    exact_rows: int = DEFAULT_EXACT_ROWS,
    class_sizes: dict | None = None,
) -> DataFrame:
    """Label each row by its rank in the seeded order of its class.

    ``cuts[label]`` lists non-decreasing rank cut points: ranks up to the first
    cut get ``names[0]``, up to the second ``names[1]``, and so on; later ranks
    get ``default``.
    """
    check_key_values(df, key)
    columns = df.columns
    data = df.select(_quoted(label).alias(_LBL), position_column(df.schema.fields, seed, key).alias(_POS))
    targets = {lbl: sorted({c for c in cut_list if c >= 1}) for lbl, cut_list in cuts.items()}
    if class_sizes is None:
        class_sizes = class_counts(df, label)
    found = locate_cut_positions(data, df, label, targets, class_sizes, exact_rows)

    n_cuts = len(names)
    fields = []
    rows = []
    straddles = {}
    for k in range(n_cuts):
        fields += [
            T.StructField(f"__strat_p{k}", T.StringType(), True),
            T.StructField(f"__strat_g{k}", T.StringType(), True),
        ]
    for lbl, cut_list in cuts.items():
        row = [lbl]
        for k, cut in enumerate(cut_list):
            if cut < 1:
                row += [None, None]
                continue
            pos, off, cnt = found[(lbl, cut)]
            first = _split_of_rank(off + 1, cut_list, names, default)
            last = _split_of_rank(off + cnt, cut_list, names, default)
            if first == last:
                row += [pos, first]
            else:
                row += [pos, _STRADDLE]
                straddles[(lbl, pos)] = [lbl, pos, off, *cut_list]
        rows.append(row)
    thresholds = _small_frame(df, label, rows, fields)

    split_expr = None
    for k in range(n_cuts):
        p = F.col(f"__strat_p{k}")
        g = F.col(f"__strat_g{k}")
        if split_expr is None:
            split_expr = F.when(F.col(_POS) < p, F.lit(names[k]))
        else:
            split_expr = split_expr.when(F.col(_POS) < p, F.lit(names[k]))
        split_expr = split_expr.when(F.col(_POS) == p, g)
    split_expr = split_expr.otherwise(F.lit(default))

    helper = [f.name for f in fields]
    assigned = (
        df.withColumn(_LBL, _quoted(label))
        .withColumn(_POS, position_column(df.schema.fields, seed, key))
        .join(thresholds, _LBL, "left")
        .withColumn(SPLIT_COLUMN, split_expr)
    )
    out_cols = [_quoted(c) for c in columns] + [F.col(SPLIT_COLUMN)]
    if not straddles:
        return assigned.select(*out_cols)

    # Rows that share a position and straddle a cut: equal rows are counted, different ones
    # ordered by content, and every set gets as many as its ranks take.
    strad_fields = [
        T.StructField(_POS, T.StringType(), False),
        T.StructField(_OFF, T.LongType(), False),
    ] + [T.StructField(f"__strat_c{k}", T.LongType(), False) for k in range(n_cuts)]
    strad_df = _small_frame(df, label, list(straddles.values()), strad_fields)
    pending = assigned.where(F.col(SPLIT_COLUMN) == _STRADDLE)
    groups = pending.groupBy(_LBL, _POS, _exact_digest(df.schema.fields).alias(_SAME)).agg(
        F.count(F.lit(1)).alias("__strat_n"), F.first(F.struct(*(_quoted(c) for c in columns))).alias("__strat_row")
    )
    before = Window.partitionBy(_LBL, _POS).orderBy(_SAME).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn(_CUM, F.coalesce(F.sum("__strat_n").over(before), F.lit(0)))
    numbered = number_copies(groups.join(strad_df, [_LBL, _POS]), F.col("__strat_n"), "__strat_copy")
    rank = F.col(_OFF) + F.col(_CUM) + F.col("__strat_copy") + 1
    rank_expr = F.lit(default)
    for k in reversed(range(n_cuts)):
        rank_expr = F.when(rank <= F.col(f"__strat_c{k}"), F.lit(names[k])).otherwise(rank_expr)
    row = F.col("__strat_row")
    numbered = numbered.select(*(row.getField(c).alias(c) for c in columns), rank_expr.alias(SPLIT_COLUMN))
    settled = assigned.where(F.col(SPLIT_COLUMN) != _STRADDLE)
    return settled.select(*out_cols).unionByName(numbered)


def quotas_of_many(counts: DataFrame, train: float, val: float, test: float) -> DataFrame:
    """(label, n, n_train, n_val, n_test) from a table of class counts."""
    rest = with_held(counts, "n", test, "n_test", "test holdout").withColumn("rest", F.col("n") - F.col("n_test"))
    quotas = with_held(rest, "rest", relative_val_fraction(train, val), "n_val", "validation holdout")
    return quotas.select("label", "n", (F.col("rest") - F.col("n_val")).alias("n_train"), "n_val", "n_test")


def _assign_many(df: DataFrame, label: str, quotas: DataFrame, sets: list, seed: int, key: str | None) -> DataFrame:
    check_key_values(df, key)
    position, content = position_column(df.schema.fields, seed, key), _exact_digest(df.schema.fields)
    return assign_by_class_table(df, label, quotas, sets, "train", position, content, SPLIT_COLUMN)


def stratified_holdout(
    df: DataFrame,
    label: str,
    fraction: float = 0.2,
    seed: int = 42,
    key: str | None = None,
    exact_rows: int = DEFAULT_EXACT_ROWS,
) -> DataFrame:
    """Hold out an exact, seeded, stratified ``fraction`` of the rows.

    Returns the input columns plus ``split``: ``'test'`` for held rows and
    ``'train'`` for kept ones. The held count of each class is its quota (see
    :func:`stratiform.operators.quotas.holdout_quotas`); which rows are held
    depends only on the rows (or the key), the class counts and the seed.
    """
    check_fraction(fraction)
    check_split_input(df, label, key)
    counts = class_counts(df, label, BROADCAST_CLASSES)
    if counts is None:
        quotas = with_held(class_table(df, label), "n", fraction, "n_test", "holdout")
        return _assign_many(df, label, quotas, [("test", "n_test")], seed, key)
    held = holdout_quotas(counts, fraction)
    cuts = {c: (held[c],) for c in counts}
    return assign_by_cuts(df, label, cuts, ("test",), "train", seed, key, exact_rows, counts)


def stratified_split(
    df: DataFrame,
    label: str,
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    key: str | None = None,
    exact_rows: int = DEFAULT_EXACT_ROWS,
) -> DataFrame:
    """Exact, seeded, stratified three-way split.

    Test is held out of all rows, then validation out of the rest at
    ``val / (train + val)``. Returns the input columns plus ``split``
    (``'train'``, ``'val'`` or ``'test'``); per class the counts equal
    :func:`split_quotas_of`. Ratios are validated before any data is read.

    ``key`` names a unique column; membership then depends only on the key,
    the label, the class counts and the seed. Without a key the row's values
    are its identity, and exact copies count as one position. Rows that share
    a key are handled like copies: the counts stay exact.
    """
    check_ratios(train, val, test)
    check_split_input(df, label, key)
    counts = class_counts(df, label, BROADCAST_CLASSES)
    if counts is None:
        quotas = quotas_of_many(class_table(df, label), train, val, test)
        return _assign_many(df, label, quotas, [("test", "n_test"), ("val", "n_val")], seed, key)
    cuts = quota_cuts(split_quotas(counts, train, val, test))
    return assign_by_cuts(df, label, cuts, ("test", "val"), "train", seed, key, exact_rows, counts)


def split_quotas_of(
    df: DataFrame, label: str, train: float = 0.64, val: float = 0.16, test: float = 0.2
) -> list[SplitQuota]:
    """Per-class train / validation / test counts a split of ``df`` will produce."""
    check_ratios(train, val, test)
    return split_quotas(class_counts(df, label), train, val, test)


def quota_frame(df: DataFrame, label: str, train=0.64, val=0.16, test=0.2) -> DataFrame:
    """Per-class quotas as a DataFrame ``(label, n, n_train, n_val, n_test)``."""
    check_ratios(train, val, test)
    counts = class_counts(df, label, BROADCAST_CLASSES)
    if counts is None:
        return quotas_of_many(class_table(df, label), train, val, test)
    quotas = split_quotas(counts, train, val, test)
    schema = T.StructType(
        [T.StructField("label", df.schema[label].dataType, False)]
        + [T.StructField(c, T.LongType(), False) for c in ("n", "n_train", "n_val", "n_test")]
    )
    rows = [[q.label, q.n, q.n_train, q.n_val, q.n_test] for q in quotas]
    return df.sparkSession.createDataFrame(rows, schema).orderBy("label")


def split_views(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The train, validation and test sets of a labelled split, without the split column."""
    return tuple(
        labelled.where(F.col(SPLIT_COLUMN) == name).drop(SPLIT_COLUMN) for name in SPLIT_NAMES
    )


def bernoulli_split(
    df: DataFrame,
    train: float = 0.64,
    val: float = 0.16,
    test: float = 0.2,
    seed: int = 42,
    key: str | None = None,
) -> DataFrame:
    """Approximate split by one seeded draw per row, with no class quotas.

    The draw depends on the key and the seed, so reruns and repartitioning never change it. Without a
    key, equal rows are counted and every copy draws for itself. Null keys are refused.
    """
    check_ratios(train, val, test)
    if SPLIT_COLUMN in df.columns:
        raise ValueError(f"the input already has a {SPLIT_COLUMN!r} column, which would be overwritten")
    check_key_values(df, key)
    if key is not None:
        u = uniform_draw(_quoted(key).cast("string"), seed)
        return df.withColumn(SPLIT_COLUMN, _split_of_draw(u, train, val))
    groups = df.groupBy(_exact_digest(df.schema.fields).alias(_SAME)).agg(
        F.count(F.lit(1)).alias("__strat_n"), F.first(F.struct(*(_quoted(c) for c in df.columns))).alias("__strat_row")
    )
    copies = number_copies(groups, F.col("__strat_n"), "__strat_copy")
    u = uniform_draw(F.struct(_SAME, "__strat_copy"), seed)
    row = F.col("__strat_row")
    return copies.select(*(row.getField(c).alias(c) for c in df.columns), _split_of_draw(u, train, val).alias(SPLIT_COLUMN))


def record_hash_split(
    df: DataFrame, train: float = 0.64, val: float = 0.16, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Approximate split by a seeded hash of each record's values: identical records always share a set.

    Needs no other rows, so it also labels the records of a stream as they arrive.
    """
    check_ratios(train, val, test)
    if SPLIT_COLUMN in df.columns:
        raise ValueError(f"the input already has a {SPLIT_COLUMN!r} column, which would be overwritten")
    return df.withColumn(SPLIT_COLUMN, _split_of_draw(uniform_draw(row_digest(df.schema.fields), seed), train, val))


def _exact_digest(fields: Sequence[T.StructField]) -> Column:
    """A row's digest that also tells 0.0 from -0.0, which hashes and groupings take for equal."""
    fractions = [_quoted(f.name).cast("string") for f in fields if any(t in f.dataType.simpleString() for t in ("double", "float"))]
    return F.concat(row_digest(fields), F.hex(F.xxhash64(F.lit(0), *fractions)))


def _split_of_draw(u: Column, train: float, val: float) -> Column:
    return (
        F.when(u < F.lit(float(train)), F.lit("train"))
        .when(u < F.lit(float(train + val)), F.lit("val"))
        .otherwise(F.lit("test"))
    )
