"""Profiling of the raw landed table: shape, missing values, numeric summary, preview, audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import is_missing
from ledgerlens.functions.quantiles import approx_quantiles, quantiles
from ledgerlens.operators.clean import dates_parse, measures_present
from ledgerlens.sources.landing import latest_deliveries

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, plus the row and column counts."""
    fields = df.schema.fields
    described = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count("*").alias("rows"))
    return counted.select(F.inline(described), F.col("rows").cast("long"), F.lit(len(fields)).alias("columns")).orderBy(
        "position"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column: how many values are NULL, or NaN in floating columns."""
    types = dict(df.dtypes)
    counts = df.agg(
        *[F.count_if(is_missing(c, types[c] in ("double", "float"))).alias(c) for c in df.columns]
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing")) for c in df.columns]))
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES]


def profile_describe(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles, max (NULL and NaN ignored).

    The columns are stacked into (column_name, value) so that one grouped
    pass computes the moments and one grouped quantile computation the
    quartiles, whatever the number of columns.
    """
    cols = list(cols or numeric_columns(df))
    parts = [df.select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    q = quantiles(long, "v", probs, by=["column_name"]) if exact else approx_quantiles(long, "v", probs, by=["column_name"])
    moments = long.groupBy("column_name").agg(
        F.count("*").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = names.join(moments, "column_name", "left").join(q.drop("n"), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    ).orderBy(F.col("_pos"))


def preview_rows(df: DataFrame, n: int = 3, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (by default loaded_at, row_id, then all other columns)."""
    order = list(order_by) if order_by else ["loaded_at", "row_id", *[c for c in df.columns if c not in ("loaded_at", "row_id")]]
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: lines after de-duplication, dropped for missing measures, then for dates, and kept.

    A line with both faults counts only as missing measures, so the three
    counts add up to the input.
    """
    latest = latest_deliveries(raw, ["order_date", "ship_date", "sales", "quantity", "profit", "shipping_cost"])
    has_measures = measures_present(latest)
    has_dates = dates_parse()
    return latest.agg(
        F.count("*").alias("input_rows"),
        F.count_if(~has_measures).alias("dropped_missing_measures"),
        F.count_if(has_measures & ~has_dates).alias("dropped_unparsed_dates"),
        F.count_if(has_measures & has_dates).alias("kept_rows"),
    ).select(*[F.col(c).cast("long") for c in ("input_rows", "dropped_missing_measures", "dropped_unparsed_dates", "kept_rows")])


def batch_load_audit(raw: DataFrame) -> DataFrame:
    """Per load batch: deliveries, repeats, lines missing measures, lines with bad dates.

    A delivery is a repeat when its row_id was already delivered at an
    earlier loaded_at, or earlier among identical copies; so every row_id
    counts once as new overall. The first delivery of each row_id is found
    with one aggregation, then joined back; nothing is ordered across the
    whole table.
    """
    has_measures = measures_present(raw)
    lines = raw.select(
        "row_id",
        "batch_id",
        "loaded_at",
        (~has_measures).alias("_missing"),
        (has_measures & ~dates_parse()).alias("_bad_dates"),
    )
    first = lines.groupBy("row_id").agg(F.min(F.struct("loaded_at", "batch_id")).alias("_first"))
    per_batch_first = first.groupBy(F.col("_first.batch_id").alias("batch_id")).agg(F.count("*").alias("_new"))
    per_batch = lines.groupBy("batch_id").agg(
        F.count("*").alias("deliveries"),
        F.count_if("_missing").alias("missing_measures"),
        F.count_if("_bad_dates").alias("unparsed_dates"),
    )
    return (
        per_batch.join(per_batch_first, "batch_id", "left")
        .select(
            "batch_id",
            F.col("deliveries").cast("long"),
            (F.col("deliveries") - F.coalesce(F.col("_new"), F.lit(0))).cast("long").alias("repeats"),
            F.col("missing_measures").cast("long"),
            F.col("unparsed_dates").cast("long"),
        )
        .orderBy("batch_id")
    )
