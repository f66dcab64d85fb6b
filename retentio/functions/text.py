"""Column expressions for text cleaning, match keys and display labels.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins
(``regexp_replace``, ``translate``, ``lower``, ``initcap``...), so the work runs
inside whole-stage code generation on the executors.  Lookup tables (the
Unicode whitespace class and the accent-folding table) are derived once, on the
Spark driver, from Python's ``unicodedata`` and embedded in the plan as
literals.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that CSV readers of the source systems turn into NULL
# (the default NA tokens of pandas' read_csv), compared verbatim.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _java_class_escape(chars: str) -> str:
    """Escape characters for use inside a Java regex character class."""
    out = []
    for ch in chars:
        cp = ord(ch)
        if cp > 0xFFFF:
            out.append("\\x{%X}" % cp)
        else:
            out.append("\\u%04X" % cp)
    return "".join(out)


@functools.lru_cache(maxsize=1)
def whitespace_chars() -> str:
    """Every character Python's ``str.isspace`` accepts (Unicode whitespace plus
    the information separators U+001C..U+001F)."""
    return "".join(chr(cp) for cp in range(0x3100) if chr(cp).isspace())


@functools.lru_cache(maxsize=1)
def ws_class() -> str:
    """Java regex character class body matching Unicode whitespace."""
    return _java_class_escape(whitespace_chars())


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs, no-break spaces,
    U+2000..U+200A, U+3000, U+001C..U+001F...).  Inner text is unchanged."""
    return F.trim(col, F.lit(whitespace_chars()))


def is_blank_or_null_token(col: Column) -> Column:
    """True when a raw cell counts as missing: NULL, empty, whitespace only, or
    exactly one of :data:`NULL_TOKENS` (untrimmed, case-sensitive)."""
    return (
        col.isNull()
        | (unicode_trim(col) == F.lit(""))
        | col.isin(*NULL_TOKENS)
    )


def blank_to_null(col: Column) -> Column:
    """NULL for missing cells (see :func:`is_blank_or_null_token`), else the
    cell unchanged and untrimmed."""
    return F.when(~is_blank_or_null_token(col), col)


def is_profile_null(col: Column) -> Column:
    """Null rule of raw-data profiles: NULL, empty string or a null token,
    compared untrimmed (whitespace-only text is *not* null here)."""
    return col.isNull() | (col == F.lit("")) | col.isin(*NULL_TOKENS)


def clean_text(col: Column) -> Column:
    """The cleaning rule of validated snapshots: null rule, then trim.

    Each cell is trimmed once: what is empty afterwards was blank."""
    return F.nullif(unicode_trim(F.when(~col.isin(*NULL_TOKENS), col)), F.lit(""))


def collapse_whitespace(col: Column) -> Column:
    """Replace runs of Unicode whitespace with one space and trim the ends."""
    ws = ws_class()
    return F.regexp_replace(
        F.regexp_replace(col, f"[{ws}]+", " "), "^ | $", ""
    )


def display_label(col: Column) -> Column:
    """Words split on whitespace, each with an upper-case first character and
    lower-case rest, joined by one space.  ``d'oeste`` gives ``D'oeste``."""
    return F.initcap(collapse_whitespace(col))


def title_word_runs(col: Column) -> Column:
    """Title case in the word-run sense: the first letter of every run of
    letters upper case, all other letters lower case (``d'oeste`` gives
    ``D'Oeste``, ``tucunaré/xa`` gives ``Tucunaré/Xa``)."""
    runs = F.regexp_extract_all(col, F.lit("(\\p{L}+|[^\\p{L}]+)"), 1)
    return F.when(
        col.isNotNull(),
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""),
    )


# ---------------------------------------------------------------------------
# Match keys: lower-case, NFKD, combining marks removed, only a-z and spaces.
# ---------------------------------------------------------------------------

def _fold_char(ch: str) -> str:
    """What one (already lower-cased) character becomes in a match key before
    whitespace runs are collapsed."""
    decomposed = unicodedata.normalize("NFKD", ch)
    kept = "".join(d for d in decomposed if unicodedata.combining(d) == 0)
    return "".join(
        d if ("a" <= d <= "z" or d.isspace()) else " " for d in kept
    )


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Derive the accent-folding tables from ``unicodedata``.

    Returns ``(source, target, expansions)``: ``translate(source, target)``
    handles every character that folds to at most one character (characters
    beyond the end of ``target`` are deleted), and ``expansions`` lists the
    few characters that fold to several characters, at least one a letter.
    Characters folding to anything else become spaces through the final
    ``[^a-z\\s]`` replacement, which yields the same key after whitespace runs
    are collapsed.
    """
    one_src, one_dst, deleted = [], [], []
    expansions: list[tuple[str, str]] = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _fold_char(ch)
        if folded == ch:
            continue
        if folded == "":
            deleted.append(ch)
        elif len(folded) == 1:
            if folded != " " or ch.isspace():
                one_src.append(ch)
                one_dst.append(folded)
        elif folded.strip(" ") == "":
            if ch.isspace():
                one_src.append(ch)
                one_dst.append(" ")
        else:
            expansions.append((ch, re.sub(" +", " ", folded)))
    return "".join(one_src) + "".join(deleted), "".join(one_dst), tuple(expansions)


def match_key(col: Column) -> Column:
    """Comparison key of a label: NULL becomes ``""``; trim; lower-case; NFKD
    with combining marks removed; every character that is neither a-z nor
    whitespace becomes a space; runs of two or more whitespace characters
    become one space; trim again.  ``" Vale Pré-Pago! "`` gives
    ``vale pre pago``; ``123`` and NULL give ``""``."""
    ws = ws_class()
    source, target, expansions = _fold_tables()
    s = F.lower(unicode_trim(F.coalesce(col, F.lit(""))))
    expanded = s
    for ch, rep in expansions:
        expanded = F.replace(expanded, F.lit(ch), F.lit(rep))
    expand_class = _java_class_escape("".join(ch for ch, _ in expansions))
    s = F.when(s.rlike(f"[{expand_class}]"), expanded).otherwise(s)
    s = F.translate(s, source, target)
    s = F.regexp_replace(s, f"[^a-z{ws}]", " ")
    s = F.regexp_replace(s, f"[{ws}]{{2,}}", " ")
    return unicode_trim(s)


# ---------------------------------------------------------------------------
# Header names: UPPER_SNAKE with accents kept.
# ---------------------------------------------------------------------------

def normalize_name(col: Column) -> Column:
    """Header name: the runs of letters and decimal digits, joined by ``_``,
    in upper case.  ``Nível--Cliente`` gives ``NÍVEL_CLIENTE``."""
    return F.upper(F.array_join(F.array_remove(F.split(col, r"[^\p{L}\p{Nd}]+"), ""), "_"))


def python_normalize_name(name: str) -> str:
    """:func:`normalize_name` for DataFrame column names (schema metadata)."""
    return "_".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in name).split()).upper()
