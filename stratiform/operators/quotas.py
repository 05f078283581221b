"""Exact per-class quotas for stratified holdouts.

Quotas depend only on the class counts, which are a small table (one row per
label value), so they are computed on the Spark driver with Python integers:
``n_c * kept`` can exceed a 64-bit long on very large tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

RATIO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SplitQuota:
    """Per-class row counts of a three-way split."""

    label: object
    n: int
    n_train: int
    n_val: int
    n_test: int


def check_ratios(train: float, val: float, test: float) -> None:
    """Refuse ratios that do not sum to 1 or are not strictly between 0 and 1."""
    ratios = {"train": train, "val": val, "test": test}
    for name, value in ratios.items():
        if value is None or isinstance(value, bool) or not isinstance(value, (int, float)):
            raise ValueError(f"ratio {name} must be a number, got {value!r}")
        if math.isnan(value):
            raise ValueError(f"ratio {name} is NaN")
    if not abs((train + val + test) - 1.0) < RATIO_TOLERANCE:
        raise ValueError(
            f"ratios must sum to 1 within {RATIO_TOLERANCE}: "
            f"{train} + {val} + {test} = {train + val + test}"
        )
    for name, value in ratios.items():
        if not 0.0 < value < 1.0:
            raise ValueError(f"ratio {name} must be strictly between 0 and 1, got {value}")


def check_fraction(fraction: float) -> None:
    """Refuse a holdout fraction that is not strictly between 0 and 1."""
    if fraction is None or isinstance(fraction, bool) or not isinstance(fraction, (int, float)):
        raise ValueError(f"fraction must be a number, got {fraction!r}")
    if not 0.0 < fraction < 1.0:
        raise ValueError(f"fraction must be strictly between 0 and 1, got {fraction}")


def relative_val_fraction(train: float, val: float) -> float:
    """Share of the non-test rows that go to validation, in double precision."""
    return val / (train + val)


def holdout_quotas(counts: Mapping[object, int], fraction: float, stage: str = "holdout") -> dict:
    """Rows held out per class when a ``fraction`` of all rows is held out.

    ``held = ceil(fraction * n)`` in double precision and ``kept = n - held``.
    Class ``c`` keeps ``floor(n_c * kept / n)`` rows; the leftover kept places go
    one each to the classes with the largest remainders, ties to the smaller
    label. Everything else of the class is held.

    Raises ``ValueError`` when there is nothing to split, a class has fewer
    than two rows, or ``kept`` or ``held`` is smaller than the number of classes.
    """
    labels = sorted(counts)
    n = sum(counts[c] for c in labels)
    if n == 0 or not labels:
        raise ValueError(f"{stage}: no rows to split")
    small = [c for c in labels if counts[c] < 2]
    if small:
        raise ValueError(
            f"{stage}: class {small[0]!r} has {counts[small[0]]} row(s); every class needs at least 2"
        )
    held = math.ceil(float(fraction) * n)
    kept = n - held
    n_classes = len(labels)
    if kept < n_classes or held < n_classes:
        raise ValueError(
            f"{stage}: {kept} kept and {held} held rows cannot cover {n_classes} classes"
        )
    kept_c = {}
    remainder = {}
    for c in labels:
        q, r = divmod(counts[c] * kept, n)
        kept_c[c] = q
        remainder[c] = r
    leftover = kept - sum(kept_c.values())
    # Largest remainder first; ties go to the smaller label (labels are sorted).
    order = sorted(range(n_classes), key=lambda i: (-remainder[labels[i]], i))
    for i in order[:leftover]:
        kept_c[labels[i]] += 1
    return {c: counts[c] - kept_c[c] for c in labels}


def split_quotas(
    counts: Mapping[object, int], train: float, val: float, test: float
) -> list[SplitQuota]:
    """Per-class train / validation / test counts of a two-stage stratified split.

    Test is held out of all rows first, then validation out of the rest at
    ``val / (train + val)``, both with :func:`holdout_quotas`.
    """
    check_ratios(train, val, test)
    test_c = holdout_quotas(counts, test, stage="test holdout")
    rest = {c: counts[c] - test_c[c] for c in counts}
    val_c = holdout_quotas(rest, relative_val_fraction(train, val), stage="validation holdout")
    return [
        SplitQuota(c, counts[c], rest[c] - val_c[c], val_c[c], test_c[c]) for c in sorted(counts)
    ]


def quota_cuts(quotas: Sequence[SplitQuota]) -> dict:
    """Rank cut points per class: ranks ``1..n_test`` are test, the next ``n_val`` validation."""
    return {q.label: (q.n_test, q.n_test + q.n_val) for q in quotas}
