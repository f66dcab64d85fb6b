"""Typed parsing of cleaned extract text: dates, amounts, tiers and ids.

Each parser is a Column expression.  Values that do not match the accepted
form become NULL instead of failing the job (ANSI mode stays on: only
``try_*`` functions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date forms: ISO year-month-day (optionally with a time of day) and
# US month/day/year.
# Year 0000 is not a calendar year.
_ISO_DATE = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$"
_ISO_DATETIME = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$"
_US_DATE = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}$"

# A plain decimal number with an optional exponent: no commas, currency signs,
# inner spaces, NaN or infinity.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# An integer id, optionally written with a trailing ".0" by a spreadsheet.
_ID_PATTERN = r"^([+-]?\d+)(\.0*)?$"


def parse_timestamp(col: Column) -> Column:
    """Parse cleaned date text to TIMESTAMP_NTZ.  Accepted: ``yyyy-M-d``,
    ``yyyy-M-d H:mm:ss`` and ``M/d/yyyy``; the value must be a real calendar
    date and time (year 1 or later, no 24th hour, no 60th minute or
    second).  Anything else is NULL.  Dates are parsed as dates and times added as intervals, so no
    time zone is involved and the result depends on the row only."""
    def as_midnight(text: Column, fmt: str) -> Column:
        return F.try_to_date(text, fmt).cast("timestamp_ntz")

    hms = F.split(F.substring_index(col, " ", -1), ":")
    hour, minute, second = (hms[i].try_cast("int") for i in range(3))
    with_time = F.when(
        (hour < 24) & (minute < 60) & (second < 60),
        as_midnight(F.substring_index(col, " ", 1), "yyyy-M-d")
        + F.make_dt_interval(F.lit(0), hour, minute, second.cast("decimal(18,6)")),
    )
    return (
        F.when(col.rlike(_ISO_DATE), as_midnight(col, "yyyy-M-d"))
        .when(col.rlike(_ISO_DATETIME), with_time)
        .when(col.rlike(_US_DATE), as_midnight(col, "M/d/yyyy"))
    )


def parse_double(col: Column) -> Column:
    """The nearest double of cleaned number text (see :data:`NUMBER_PATTERN`),
    else NULL."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def parse_cents(col: Column) -> Column:
    """Exact decimal value of cleaned number text rounded half away from zero
    to cents, as DECIMAL(18,2); NULL when unparseable or when its absolute
    value reaches 10^16.  ``10.005`` gives 10.01 and ``0.004`` gives 0.00."""
    # DECIMAL(18,2) holds magnitudes below 10^16 only, so the cast itself
    # returns NULL for larger values.
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("decimal(18,2)"))


def cents_from_double(col: Column) -> Column:
    """Round a double amount to cents as DECIMAL(18,2) (half away from zero on
    the double's decimal text), NULL beyond the type's range."""
    text = col.cast("string")
    return parse_cents(text)


def parse_id(col: Column) -> Column:
    """Customer id text to BIGINT: an optional sign and digits, optionally
    followed by ``.`` and zeros only; anything else or out of range is NULL."""
    # regexp_extract gives "" when the text does not match, which casts to NULL.
    return F.regexp_extract(col, _ID_PATTERN, 1).try_cast("bigint")


def round_tier(col: Column) -> Column:
    """A numeric tier rounded half away from zero to an integer, as
    DECIMAL(6,0); NULL when absent or of 7 or more digits."""
    rounded = F.round(col.cast("double"), 0)
    return F.when(F.abs(rounded) < F.lit(1_000_000.0), rounded.try_cast("decimal(6,0)"))


def round_score(col: Column) -> Column:
    """A match score rounded half away from zero to 2 decimals (on its shortest
    decimal form), as DECIMAL(6,2)."""
    return F.round(col.cast("double"), 2).cast("decimal(6,2)")
