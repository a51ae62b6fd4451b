"""Dates whose day and month were swapped, settled by the other lines of the order and by the ship dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_readings, month_text, remap_year


def _shipped(readings: str, ordered: str) -> Column:
    """The earliest reading of a ship date on or after the order date."""
    return F.array_min(F.filter(readings, lambda day: day >= F.col(ordered)))


def repair_dates(lines: DataFrame, order_text: str = "order_text", ship_text: str = "ship_text") -> DataFrame:
    """Cleaned lines with the order and ship date that fit their whole order, and whether the order is settled.

    A text like '03/04/2012' has two readings. The lines of an order share one
    order date: a reading that all their texts have, with a ship date on or
    after it on every line. Of several, the one with the least days to
    shipment in total is taken. An order keeps its dates if none fits or two
    are equally good; a line without an order id is an order of its own.

    Readings are counted per order and date before an order's dates are
    compared, so one task holds an order's distinct dates at most, never its
    lines. The two text columns are dropped; ``cleaned_order_date`` and
    ``cleaned_ship_date`` hold the dates as they were.
    """
    order = F.coalesce(F.concat(F.lit("order "), "order_id"), F.concat(F.lit("line "), F.col("row_id").cast("string")))
    lines = lines.withColumns({"_order": order, "_ships": date_readings(ship_text)})

    readings = lines.select("_order", "_ships", F.posexplode(date_readings(order_text)).alias("_place", "_day"))
    gap = F.datediff(_shipped("_ships", "_day"), "_day")
    days = readings.groupBy("_order", "_day").agg(
        F.count(gap).alias("fits"), F.sum(gap).alias("gaps"), F.count_if(F.col("_place") == 0).alias("lines")
    )
    # Dates that fit most lines come first, then those with the least days to shipment.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("fits")).alias("misfits"), "gaps", "_day")))
    orders = days.groupBy("_order").agg(F.sum("lines").alias("lines"), ranked.alias("ranked"))
    best, other = F.col("ranked")[0], F.get("ranked", F.lit(1))
    tie = (other["misfits"] == best["misfits"]) & (other["gaps"] == best["gaps"])
    settled = orders.where((best["misfits"] == -F.col("lines")) & ~F.coalesce(tie, F.lit(False)))

    joined = lines.join(settled.select("_order", best["_day"].alias("_day")), "_order", "left")
    dated = joined.withColumns(
        {
            "cleaned_order_date": F.col("order_date"),
            "cleaned_ship_date": F.col("ship_date"),
            "order_date": F.coalesce(remap_year("_day"), "order_date"),
            "ship_date": F.coalesce(remap_year(_shipped("_ships", "_day")), "ship_date"),
            "settled": F.col("_day").isNotNull(),
        }
    )
    dated = dated.withColumns({"year": F.year("order_date"), "month": month_text("order_date")})
    return dated.drop("_order", "_ships", "_day", order_text, ship_text)
