"""Cleaning operators: missing measures, mixed dates, year remap, fences.

Each operator is a ``DataFrame -> DataFrame`` step; ``prepare`` chains them
into the three presets (script, notebook, dashboard) that differ by design.
Statistics that a step needs (quartiles, percentiles) are computed in Spark
over the step's own input; only the resulting bounds (a few numbers) reach
Spark's driver, and the filter applies them as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_text, parse_date_text, remap_year
from ledgerlens.functions.measures import is_missing, to_money
from ledgerlens.functions.quantiles import DEFAULT_ACCURACY, approx_quantiles, quantiles
from ledgerlens.session import materialize
from ledgerlens.schema import CLEAN_COLUMNS, CLEAN_INPUT, DATE_FORMATS, MEASURES, MONEY, YEAR_MAP
from ledgerlens.sources.landing import latest_deliveries

DATE_COLUMNS = ("order_date", "ship_date")
PRESETS = ("script", "notebook", "dashboard")
# Labels the dashboard's default "everything selected" filter requires.
DASHBOARD_LABELS = ("market", "category", "sub_category", "segment")


def measures_present(df: DataFrame, cols: Sequence[str] = MEASURES) -> Column:
    """True when every measure in ``cols`` is neither NULL nor NaN."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c, types[c] in ("double", "float"))
    return cond


def drop_null_measures(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows whose measures are all present (NaN counts as missing)."""
    return df.where(measures_present(df, cols))


def parse_mixed_dates(
    df: DataFrame, cols: Sequence[str] = DATE_COLUMNS, formats: Sequence[tuple[str, str]] = DATE_FORMATS
) -> DataFrame:
    """Replace each date text column by its parsed date (NULL when unparseable)."""
    return df.withColumns({c: parse_date_text(c, formats) for c in cols})


def dates_parse(cols: Sequence[str] = DATE_COLUMNS, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """True when every date text in ``cols`` parses."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & parse_date_text(c, formats).isNotNull()
    return cond


def drop_unparsed_dates(df: DataFrame, cols: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Drop rows where any of the parsed date columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def remap_years(df: DataFrame, cols: Sequence[str] = DATE_COLUMNS, year_map: Mapping[int, int] = YEAR_MAP) -> DataFrame:
    """Move each date column independently from a mislabelled year to its true one."""
    return df.withColumns({c: remap_year(c, year_map) for c in cols})


def calendar_columns(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add the order year and its 'yyyy-MM' month."""
    return df.withColumns({"year": F.year(col), "month": month_text(col)})


def shipping_days(df: DataFrame) -> DataFrame:
    """Add whole days from order to shipment, negative gaps raised to 0."""
    gap = F.datediff("ship_date", "order_date")
    return df.withColumn("shipping_days", F.when(gap < 0, F.lit(0)).otherwise(gap))


def money_columns(df: DataFrame, cols: Sequence[str] = MONEY) -> DataFrame:
    """Turn double amounts into exact decimal(18,4)."""
    return df.withColumns({c: to_money(c) for c in cols})


def iqr_bounds(
    df: DataFrame, col: str, k: float = 1.5, exact: bool = True, accuracy: int | None = None
) -> tuple[float | None, float | None]:
    """The fences Q1 - k·IQR and Q3 + k·IQR of a column, as numbers.

    One small action: the quartiles are computed in Spark and only the two
    fences come back (both None on no rows).
    """
    probs = {"q1": 0.25, "q3": 0.75}
    if exact:
        q = quantiles(df, col, probs, accuracy=accuracy or DEFAULT_ACCURACY)
    else:
        q = approx_quantiles(df, col, probs, **({"accuracy": accuracy} if accuracy else {}))
    row = q.select("q1", "q3").first()
    if row is None or row["q1"] is None:
        return None, None
    iqr = row["q3"] - row["q1"]
    return row["q1"] - k * iqr, row["q3"] + k * iqr


def within(col: str, lower: float | None, upper: float | None) -> Column:
    """``col`` inside [lower, upper], both ends included; nothing passes without bounds."""
    if lower is None or upper is None:
        return F.lit(False)
    return F.col(col).cast("double").between(F.lit(float(lower)), F.lit(float(upper)))


def iqr_filter(
    df: DataFrame, cols: Sequence[str] = ("sales", "profit"), k: float = 1.5, exact: bool = True
) -> DataFrame:
    """Apply k·IQR fences column after column.

    Each column's quartiles come from the rows that survived the previous
    fences, so the order of ``cols`` matters; a one-pass filter with every
    fence computed on the full table gives a different, wrong answer. The
    fences are computed eagerly (one small action each) and applied as
    literals, which keeps the returned plan flat. Pass a materialised input
    (see ``materialize``) so each fence does not recompute it.
    """
    out = df
    for c in cols:
        out = out.where(within(c, *iqr_bounds(out, c, k, exact)))
    return out


def fenced_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines inside both fences, sales first.

    Only the two measures are stored to work out the fences. The lines stay a
    plan, so a query reads just the columns it needs.
    """
    measures = materialize(lines.select("sales", "profit"))
    inside = within("sales", *iqr_bounds(measures, "sales"))
    return lines.where(inside & within("profit", *iqr_bounds(measures.where(inside), "profit")))


def percentile_range(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99) -> tuple[float | None, float | None]:
    """The column's ``lo`` and ``hi`` percentiles (linear interpolation), as numbers."""
    row = quantiles(df, col, {"lower": lo, "upper": hi}).first()
    return row["lower"], row["upper"]


def dashboard_label_filter(df: DataFrame, cols: Sequence[str] = DASHBOARD_LABELS) -> DataFrame:
    """The dashboard's default selection: every non-NULL label of each filter."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def cleaned_deliveries(deliveries: DataFrame, order: str = "loaded_at") -> DataFrame:
    """Every delivery with its cleaning verdict ``ok``, its ``order`` column and its cleaned columns.

    The same rules as the script preset: measures present, both dates
    parse, years remapped, money as decimal(18,4), year and month of the
    order date. Rows that fail keep row_id and order, so a failed newer
    delivery still replaces an older good one.
    """
    # Each step names the dates of the one before, so that a text is parsed once.
    parsed = parse_mixed_dates(deliveries)
    ok = measures_present(parsed) & F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    dated = remap_years(parsed.withColumn("ok", ok))
    return calendar_columns(money_columns(dated)).select("ok", order, *CLEAN_COLUMNS)


def clean_lines(
    raw: DataFrame, remap: bool = True, year_map: Mapping[int, int] = YEAR_MAP, extra: Sequence[str] = ()
) -> DataFrame:
    """Cleaning shared by every preset, applied to already de-duplicated lines.

    Drops rows missing a measure, parses both date texts and drops rows
    where either fails, optionally remaps the years, converts money to
    decimal(18,4) and adds year and month. Text columns are copied as is,
    and so are further columns named in ``extra``.
    """
    out = drop_unparsed_dates(parse_mixed_dates(drop_null_measures(raw)))
    if remap:
        out = remap_years(out, DATE_COLUMNS, year_map)
    out = calendar_columns(money_columns(out))
    return out.select(*CLEAN_COLUMNS, *extra)


def prepare(
    raw: DataFrame, preset: str = "script", year_map: Mapping[int, int] = YEAR_MAP, extra: Sequence[str] = ()
) -> DataFrame:
    """Landed order lines to the analysis table of one preset, with the ``extra`` columns of their deliveries.

    ``script``: latest delivery per row_id, then ``clean_lines`` with the
    year remap. ``notebook``: the same without the remap. ``dashboard``: the
    script table, then sequential 1.5·IQR fences on sales and profit, then
    the default filter that removes NULL market, category, sub-category and
    segment labels.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")
    latest = latest_deliveries(raw, [*CLEAN_INPUT, *extra])
    cleaned = clean_lines(latest, remap=preset != "notebook", year_map=year_map, extra=extra)
    if preset == "dashboard":
        cleaned = dashboard_label_filter(fenced_lines(cleaned))
    return cleaned


def unfiltered_dashboard_lines(raw: DataFrame) -> DataFrame:
    """The script table after both fences, before the default label filter."""
    return fenced_lines(prepare(raw, "script"))
