"""Quota arithmetic of the stratified splits, including every refused input."""

import pytest

from stratiform.operators.quotas import check_ratios, holdout_quotas, split_quotas


def counts(*sizes):
    return {label: n for label, n in enumerate(sizes)}


def table(quotas):
    return (
        [q.n_train for q in quotas],
        [q.n_val for q in quotas],
        [q.n_test for q in quotas],
    )


@pytest.mark.parametrize(
    "sizes, ratios, expected",
    [
        ((80, 20), (0.64, 0.16, 0.2), ([51, 13], [13, 3], [16, 4])),
        ((79, 22), (0.64, 0.16, 0.2), ([50, 14], [13, 3], [16, 5])),
        ((98, 2), (0.64, 0.16, 0.2), ([62, 2], [16, 0], [20, 0])),
        ((7, 7, 7), (0.64, 0.16, 0.2), ([4, 4, 4], [2, 1, 1], [1, 2, 2])),
        ((80, 20), (0.73, 0.20, 0.07), ([58, 14], [16, 4], [6, 2])),
        ((50,), (0.64, 0.16, 0.2), ([32], [8], [10])),
    ],
)
def test_split_quota_cases(sizes, ratios, expected):
    quotas = split_quotas(counts(*sizes), *ratios)
    assert table(quotas) == expected
    assert all(q.n_train + q.n_val + q.n_test == q.n for q in quotas)


def test_test_total_is_ceiling_of_fraction():
    quotas = split_quotas(counts(333, 91, 17), 0.64, 0.16, 0.2)
    assert sum(q.n_test for q in quotas) == 89  # ceil(0.2 * 441)


def test_large_counts_use_exact_integers():
    # n_c * kept exceeds 2**63 here; Python integers keep it exact.
    big = {0: 4_000_000_000, 1: 3_000_000_001}
    held = holdout_quotas(big, 0.2)
    assert sum(held.values()) == 1_400_000_001


@pytest.mark.parametrize(
    "ratios",
    [(0.6, 0.2, 0.1), (0.8, 0.0, 0.2), (0.0, 0.0, 1.0), (0.9, -0.1, 0.2), (float("nan"), 0.5, 0.5)],
)
def test_bad_ratios_refused(ratios):
    with pytest.raises(ValueError):
        check_ratios(*ratios)


@pytest.mark.parametrize(
    "sizes, ratios",
    [
        ((99, 1), (0.64, 0.16, 0.2)),
        ((98, 2), (0.3, 0.2, 0.5)),
        ((3, 3), (0.64, 0.16, 0.2)),
        ((), (0.64, 0.16, 0.2)),
    ],
)
def test_too_small_classes_refused(sizes, ratios):
    with pytest.raises(ValueError):
        split_quotas(counts(*sizes), *ratios)


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(min_value=2, max_value=10_000), min_size=1, max_size=12),
    st.floats(min_value=0.01, max_value=0.99),
)
def test_holdout_quota_properties(sizes, fraction):
    import math

    n = sum(sizes)
    held_total = math.ceil(fraction * n)
    if n - held_total < len(sizes) or held_total < len(sizes):
        with pytest.raises(ValueError):
            holdout_quotas(counts(*sizes), fraction)
        return
    held = holdout_quotas(counts(*sizes), fraction)
    assert sum(held.values()) == held_total
    kept = n - held_total
    for label, size in enumerate(sizes):
        exact = size * kept / n
        assert 0 <= held[label] <= size
        assert math.floor(exact) <= size - held[label] <= math.floor(exact) + 1
