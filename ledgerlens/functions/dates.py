"""Column expressions for the date texts of exported order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import DATE_FORMATS, YEAR_MAP


def _attempts(text: Column | str, formats: Sequence[tuple[str, str]]) -> list[Column]:
    value = F.trim(F.col(text) if isinstance(text, str) else text)
    return [F.when(value.rlike(shape), F.try_to_date(value, pattern)) for pattern, shape in formats]


def parse_date_text(text: Column | str, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """Parse a date text written in any of ``formats``; NULL when none fits.

    The text is trimmed, then each (pattern, shape) pair is tried in order:
    the text must have exactly the shape, and the pattern must give a real
    calendar date. ``coalesce`` stops at the first format that succeeds, so
    '03-04-2012' is 3 April (day first with dashes) while '03/04/2012' is
    4 March (month first with slashes).
    """
    return F.coalesce(*_attempts(text, formats))


def date_readings(text: Column | str, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """Every real date that a text can mean, as an array: '03/04/2012' is 4 March or 3 April."""
    return F.array_distinct(F.array_compact(F.array(*_attempts(text, formats))))


def remap_year(date: Column | str, year_map: Mapping[int, int] = YEAR_MAP) -> Column:
    """Move a date from a mislabelled year to its true year.

    Month and day are kept; 29 February becomes 28 February when the target
    year is not a leap year (``add_months`` clamps to the month's end).
    Years outside ``year_map`` pass through unchanged.
    """
    d = F.col(date) if isinstance(date, str) else date
    # The date stands only twice in here: it may be a text that is costly to parse.
    months = [F.lit(v) for source_year, true_year in year_map.items() for v in (source_year, (true_year - source_year) * 12)]
    moved = F.try_element_at(F.create_map(*months), F.year(d)) if months else F.lit(0)
    return F.add_months(d, F.coalesce(moved, F.lit(0)))


def month_text(date: Column | str) -> Column:
    """The 'yyyy-MM' month of a date."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")
