"""Column expressions for measures: missing values, money, ratios, growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY_TYPE

SUM_TYPE = "decimal(28,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as missing, like NULL."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str, is_double: bool = True) -> Column:
    """True when a value is NULL, or NaN for a floating column."""
    c = _col(c)
    return c.isNull() | F.isnan(c) if is_double else c.isNull()


def to_money(c: Column | str) -> Column:
    """A double amount as decimal(18,4), rounded half up; NULL if it does not fit."""
    return _col(c).try_cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as decimal(28,4)."""
    return F.sum(_col(c)).cast(SUM_TYPE)


def money_sum_or_zero(c: Column | str) -> Column:
    """Exact sum that reads 0, not NULL, over no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(SUM_TYPE)


def ratio_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100 as a double; NULL when the denominator is 0 or NULL."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den * 100)


def ratio_pct_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100, reading 0 on a zero or missing base."""
    return F.coalesce(ratio_pct(numerator, denominator), F.lit(0.0))


def growth(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous x 100, or 0 when previous is 0 or missing."""
    cur = _col(current)
    prev = _col(previous)
    return F.coalesce(F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double") * 100), F.lit(0.0))
