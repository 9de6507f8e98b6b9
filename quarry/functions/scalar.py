"""Scalar column expressions shared by the pipelines.

All of them compose Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Miles to kilometres.
KM_PER_MILE = 1.60934

# Text that raw loaders treat as a missing value.
NULL_TOKENS = ("\\N", "NULL", "NUL", "")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """ROUND half away from zero (Spark's ``round``)."""
    return F.round(col_(c), places)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / NULLIF(b, 0)``: NULL instead of an error when the divisor is 0 or NULL."""
    return F.try_divide(col_(a), col_(b))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (fractions dropped), independent of the session zone for
    ``timestamp_ntz`` values."""
    return F.unix_timestamp(col_(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole-second difference ``end - start`` of two timestamps."""
    return epoch_seconds(end) - epoch_seconds(start)


def null_if_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text is one of ``tokens``; otherwise the text unchanged."""
    c = col_(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def digits_to_long(c: str | Column) -> Column:
    """A whole number from text made only of digits; NULL for anything else."""
    c = col_(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def digits_to_int(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def is_digits(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike("^[0-9]+$"), F.lit(False))


def parse_mixed_date(c: str | Column) -> Column:
    """A date from text that is day-first when it holds ``/`` (``7/5/2020``) and ISO otherwise
    (``2020-05-07``). Unparseable text, ``NaN`` and NULL give NULL."""
    c = F.trim(col_(c))
    return (F.when(F.instr(c, "/") > 0, F.try_to_date(c, "d/M/yyyy"))
             .otherwise(F.try_to_date(F.substring(c, 1, 10), "yyyy-M-d")))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col_(c)))


def normalize_text(c: str | Column, junk: Iterable[str], default: str | Column) -> Column:
    """Trim and lower-case; NULL or one of the ``junk`` tokens (compared after cleaning) becomes
    ``default`` (a literal or another column)."""
    v = lower_trim(c)
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(v.isNull() | v.isin(list(junk)), d).otherwise(v)


def flag(c: str | Column, truthy: Iterable[str]) -> Column:
    """Text to boolean: true only for one of ``truthy``; anything else, NULL included, is false."""
    return F.coalesce(col_(c).isin(list(truthy)), F.lit(False))


def surrogate_key(*cols: str | Column) -> Column:
    """A repeatable text key over raw values: equal tuples give equal keys and a NULL differs from
    every text. Each value is tagged as present or missing before hashing."""
    parts = []
    for c in cols:
        c = col_(c).cast("string")
        parts.append(F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(c).cast("string"),
                                                                         F.lit(":"), c)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def truncate_decimal(c: str | Column, places: int = 2, precision: int = 12) -> Column:
    """Cut a decimal toward zero to ``places`` decimals (no rounding)."""
    c = col_(c)
    scaled = F.pow(F.lit(10), F.lit(places)).cast("decimal(38,0)")
    cut = F.when(c >= 0, F.floor(c * scaled)).otherwise(F.ceil(c * scaled))
    return (cut.cast("decimal(38,0)") / scaled).cast(f"decimal({precision},{places})")


def month_label(ts: str | Column, pattern: str = "yyyy-MM") -> Column:
    return F.date_format(col_(ts), pattern)
