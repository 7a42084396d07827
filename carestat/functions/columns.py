"""Scalar column functions; each returns a Spark ``Column``.

All of them are built-in expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 4294967296.0  # 16 ** 8, the range of an 8-hex-digit hash


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_hash(salt: str, key: str | Column) -> Column:
    """h(salt, key): the first 8 hex digits of md5('salt:key') as an integer.

    A pure function of the key, so a draw made with it does not depend on
    partitioning, row order or retries.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_hash(salt: str, key: str | Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a key."""
    return salted_hash(salt, key).cast("double") / F.lit(HASH_RANGE)


def flag(predicate: Column) -> Column:
    """A predicate as 0/1; a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def map_values(c: str | Column, mapping: dict) -> Column:
    """Recode values by a small fixed mapping; anything else becomes null."""
    out = None
    for key, value in mapping.items():
        cond = _col(c) == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def in_set(c: str | Column, values: Iterable[str]) -> Column:
    return _col(c).isin(list(values))


def year_month(d: str | Column) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_name(d: str | Column) -> Column:
    """Full English month name of a date, e.g. 'March'."""
    return F.date_format(_col(d), "MMMM")


def round_half_up(x: str | Column, places: int = 2) -> Column:
    """SQL rounding: halves away from zero."""
    return F.round(_col(x), places)


def round_half_even(x: str | Column, places: int = 0) -> Column:
    """Banker's rounding: halves to the even digit."""
    return F.bround(_col(x), places)


def sigmoid(x: str | Column) -> Column:
    """Log-odds to probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(x)))


def band(x: str | Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Label a number by right-closed bands (lo, hi]; outside all bands is null."""
    value = _col(x)
    out = None
    for lo, hi, label in bands:
        cond = (value > F.lit(lo)) & (value <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def safe_ratio(num: str | Column, den: str | Column, default=None) -> Column:
    """num / den; ``default`` (null unless given) when den is 0 or null."""
    out = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return out if default is None else F.coalesce(out, F.lit(float(default)))


def money_text(x: str | Column, symbol: str = "₹") -> Column:
    """Whole units with comma thousands separators, halves to even: '₹1,234,500'."""
    return F.concat(F.lit(symbol), F.format_number(F.bround(_col(x), 0), 0))


def one_place_text(x: str | Column, suffix: str) -> Column:
    """A number to one place, halves to even, followed by a suffix; null stays null."""
    return F.when(_col(x).isNotNull(), F.concat(F.format_string("%.1f", F.bround(_col(x), 1)), F.lit(suffix)))
