"""The weighted fuzzy scorer against worked values and brute-force versions."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retentio.functions import fuzzy


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def partial_brute(a: str, b: str) -> Fraction:
    """Every window of the longer string, cut windows included, no pruning."""
    if not a or not b:
        return Fraction(100) if not a and not b else Fraction(0)

    def one_way(s, t):
        n, m = len(s), len(t)
        windows = [t[:i] for i in range(1, n)] + [t[i:i + n] for i in range(m - n + 1)] + [t[i:] for i in range(m - n + 1, m)]
        return max(Fraction(200 * lcs_dp(s, w), n + len(w)) for w in windows)

    s, t = (a, b) if len(a) <= len(b) else (b, a)
    best = one_way(s, t)
    if len(a) == len(b):
        best = max(best, one_way(t, s))
    return best


keys = st.text(alphabet="abcdeno ", min_size=0, max_size=14).map(lambda s: " ".join(s.split()))


@settings(max_examples=300, deadline=None)
@given(keys, keys)
def test_lcs_matches_dynamic_programming(a, b):
    assert fuzzy.lcs_length(a, b) == lcs_dp(a, b)


@settings(max_examples=300, deadline=None)
@given(keys, keys)
def test_partial_ratio_matches_brute_force(a, b):
    assert fuzzy.partial_ratio(a, b) == partial_brute(a, b)


@settings(max_examples=200, deadline=None)
@given(keys, keys)
def test_score_is_bounded_and_symmetric(a, b):
    s = fuzzy.exact_weighted_ratio(a, b)
    assert 0 <= s <= 100
    assert s == fuzzy.exact_weighted_ratio(b, a)


def test_identical_keys_score_100():
    assert fuzzy.weighted_ratio("porto tucunare", "porto tucunare") == 100.0


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ("mana", "manaus", 90.0),
        ("mana", "manacapuru", 90.0),
        ("manao", "manacapuru", 80.0),
        ("manao", "manaus", 72.73),
        ("manuas", "manaus", 83.33),
        ("manaus am", "manaus", 90.0),
        ("itacoatira", "itacoatiara", 95.24),
        ("pres figueiredo", "presidente figueiredo", 83.33),
        ("figueiredo presidente", "presidente figueiredo", 95.0),
        ("iranduva", "iranduba", 87.5),
        ("sao paulo", "manaus", 45.0),
        ("vale", "vale pre pago", 90.0),
        ("recarg dig", "recarga digital", 81.0),
        ("recarga", "recarga digital", 90.0),
        ("digital recarga", "recarga digital", 95.0),
        ("seguro", "vale pre pago", 45.0),
        ("", "manaus", 0.0),
    ],
)
def test_worked_scores(a, b, expected):
    assert round(fuzzy.weighted_ratio(a, b), 2) == expected


def test_threshold_case_is_exact():
    # 5 of 10 windows: partial 800/9 times 9/10 is exactly 80.
    assert fuzzy.exact_weighted_ratio("manao", "manacapuru") == Fraction(80)


def test_far_length_ratio_uses_lower_weight():
    # A 1-character key inside a 9-character key: k = 9 > 8.
    assert fuzzy.weighted_ratio("a", "abcdefghi") == pytest.approx(60.0)
