"""Weighted fuzzy similarity of two match keys, on a 0-100 scale.

The scorer combines an LCS-based ratio with partial-window and token-based
variants (the classic "weighted ratio"):

* ``ratio(a, b) = 100 * (1 - (|a| + |b| - 2 L) / (|a| + |b|))`` with ``L`` the
  longest-common-subsequence length (a substitution costs 2).
* ``partial(a, b)``: best ratio of the shorter string against every
  equal-length window of the longer one, plus the shorter windows cut off at
  either end; at equal lengths both directions are tried.
* ``token_sort``: ratio of the whitespace tokens, sorted and joined.
* ``token_set``: with ``I`` the sorted shared tokens and ``A``/``B`` each side's
  sorted rest: 100 if ``I`` is non-empty and ``A`` or ``B`` empty, else the
  best of ``ratio(I+A, I+B)``, ``ratio(I, I+A)`` and ``ratio(I, I+B)``.
* ``partial_token``: 100 if a token is shared, else the best ``partial`` of
  the sorted tokens, with and without repeats.
* ``score``: 0 if either side is empty; with ``k`` = longer / shorter length,
  ``k < 1.5`` gives ``max(ratio, 0.95 * max(token_sort, token_set))``, else
  ``max(ratio, s * partial, 0.95 * s * partial_token)`` with ``s`` = 0.9 when
  ``k <= 8`` and 0.6 otherwise.

Scores are only ever computed for *distinct* (key, candidate) pairs produced
by a Spark similarity join; the per-pair helper below is plain Python and is
shipped to executors inside an Arrow-batched pandas UDF.  Scores are kept as
exact fractions until the end, so a key exactly at a threshold such as 80 is
never pushed across it by floating-point rounding.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Functions of this module run inside Python tasks; ship them with the plan
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weights of the combined score, and the length ratios that select them.
UNBASE_SCALE = Fraction(95, 100)
PARTIAL_SCALE_NEAR = Fraction(90, 100)
PARTIAL_SCALE_FAR = Fraction(60, 100)
PARTIAL_FAR_LENGTH_RATIO = 8
TOKEN_LENGTH_RATIO = Fraction(3, 2)
_HUNDRED = Fraction(100)
_ZERO = Fraction(0)


def lcs_length(a: str, b: str) -> int:
    """Longest-common-subsequence length by the bit-parallel recurrence
    (Allison-Dix / Hyyrö): ``v`` starts all ones over ``a``; for each
    character of ``b``: ``u = v & mask[c]``, ``v = (v + u) | (v - u)``.  The
    LCS is the number of zero bits left in ``v``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    ones = (1 << len(a)) - 1
    v = ones
    for ch in b:
        m = masks.get(ch)
        if m is None:
            continue
        u = v & m
        v = ((v + u) | (v - u)) & ones
    return len(a) - v.bit_count()


def ratio(a: str, b: str) -> Fraction:
    total = len(a) + len(b)
    if total == 0:
        return _HUNDRED
    return Fraction(200 * lcs_length(a, b), total)


def _partial_one_way(shorter: str, longer: str) -> Fraction:
    n, m = len(shorter), len(longer)
    chars = set(shorter)
    best = _ZERO
    # Windows cut off at the left end: longer[:i] for i < n.
    for i in range(1, n):
        if longer[i - 1] in chars:
            best = max(best, ratio(shorter, longer[:i]))
    # Full-length windows.
    for i in range(m - n + 1):
        if longer[i + n - 1] in chars:
            best = max(best, ratio(shorter, longer[i:i + n]))
    # Windows cut off at the right end: longer[i:] for i > m - n.
    for i in range(m - n + 1, m):
        if longer[i] in chars:
            best = max(best, ratio(shorter, longer[i:]))
    return best


def partial_ratio(a: str, b: str) -> Fraction:
    if not a and not b:
        return _HUNDRED
    if not a or not b:
        return _ZERO
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    best = _partial_one_way(shorter, longer)
    if best != _HUNDRED and len(a) == len(b):
        best = max(best, _partial_one_way(longer, shorter))
    return best


def token_sort_ratio(a: str, b: str) -> Fraction:
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set_ratio(a: str, b: str) -> Fraction:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return _ZERO
    shared = ta & tb
    rest_a, rest_b = ta - tb, tb - ta
    if shared and (not rest_a or not rest_b):
        return _HUNDRED
    inter = " ".join(sorted(shared))
    ja, jb = " ".join(sorted(rest_a)), " ".join(sorted(rest_b))
    sa = f"{inter} {ja}" if inter else ja
    sb = f"{inter} {jb}" if inter else jb
    best = ratio(sa, sb)
    if inter:
        best = max(best, ratio(inter, sa), ratio(inter, sb))
    return best


def partial_token_ratio(a: str, b: str) -> Fraction:
    tokens_a, tokens_b = a.split(), b.split()
    set_a, set_b = set(tokens_a), set(tokens_b)
    if not set_a or not set_b:
        return _ZERO
    if set_a & set_b:
        return _HUNDRED
    best = partial_ratio(" ".join(sorted(tokens_a)), " ".join(sorted(tokens_b)))
    if len(tokens_a) == len(set_a) and len(tokens_b) == len(set_b):
        return best
    return max(best, partial_ratio(" ".join(sorted(set_a)), " ".join(sorted(set_b))))


def exact_weighted_ratio(a: str | None, b: str | None) -> Fraction:
    """Combined similarity of two keys as an exact fraction of 100."""
    if not a or not b:
        return _ZERO
    la, lb = len(a), len(b)
    k = Fraction(max(la, lb), min(la, lb))
    base = ratio(a, b)
    if k < TOKEN_LENGTH_RATIO:
        tokens = max(token_sort_ratio(a, b), token_set_ratio(a, b))
        return max(base, tokens * UNBASE_SCALE)
    scale = PARTIAL_SCALE_NEAR if k <= PARTIAL_FAR_LENGTH_RATIO else PARTIAL_SCALE_FAR
    best = max(base, partial_ratio(a, b) * scale)
    return max(best, partial_token_ratio(a, b) * UNBASE_SCALE * scale)


def weighted_ratio(a: str | None, b: str | None) -> float:
    """Combined similarity of two keys, 0 to 100 (see the module docstring),
    as the double nearest to the exact value."""
    return float(exact_weighted_ratio(a, b))


@F.pandas_udf(DoubleType())
def _weighted_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [weighted_ratio(x, y) for x, y in zip(a.tolist(), b.tolist())],
        dtype="float64",
    )


def weighted_ratio_col(a: Column | str, b: Column | str) -> Column:
    """Column expression scoring ``a`` against ``b`` (Arrow-batched)."""
    return _weighted_ratio_udf(a, b)
