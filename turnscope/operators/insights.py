"""The insight report as rows of ``(section, position, subject, text)``.

Every input is an already-aggregated summary of a handful of rows (top five
destinations, four coefficients, three drivers per hardest destination, top
five countries), so building the text costs nothing next to the summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnscope.functions.formatting import fixed
from turnscope.operators.summaries import COUNTRY, DEST

NO_REGRESSION_TEXT = "Not enough data for regression. Showing correlations would be an alternative."
ROW_SCHEMA = "section string, position int, subject string, text string"


def _num(c, places: int) -> Column:
    return F.coalesce(fixed(c, places), F.lit("nan"))


def _positioned(df: DataFrame, section: str, order: list[Column], subject: Column, text: Column) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(
        F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        subject.cast("string").alias("subject"),
        text.alias("text"),
    )


def destination_lines(dest_summary: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("avg_difficulty").desc_nulls_last(), F.col(DEST).asc_nulls_last()]
    top = dest_summary.orderBy(*order).limit(n)
    text = F.concat(
        F.lit("avg difficulty "), _num("avg_difficulty", 2), F.lit(", "),
        _num("pct_difficult", 1), F.lit("% flights classified as Difficult (n="),
        F.col("flights").cast("string"), F.lit(")"),
    )
    return _positioned(top, "destinations", order, F.col(DEST), text)


def driver_lines(drivers: DataFrame) -> DataFrame:
    order = [F.col("coef").desc_nulls_last(), F.col("feature")]
    fitted = drivers.where(F.col("coef").isNotNull())
    lines = _positioned(
        fitted, "drivers", order, F.col("feature"),
        F.concat(F.lit("coefficient "), _num("coef", 3), F.lit(" (standardized)")),
    )
    spark = drivers.sparkSession
    fallback = spark.createDataFrame([("drivers", 1, None, NO_REGRESSION_TEXT)], ROW_SCHEMA)
    # The fallback line stands in only when no coefficient was fitted.
    return lines.unionByName(fallback.join(F.broadcast(fitted.select(F.lit(1).alias("_any")).limit(1)), how="left_anti"))


def destination_driver_lines(top_drivers: DataFrame) -> DataFrame:
    pieces = top_drivers.select(
        "destination", "position", "n",
        F.concat(F.col("feature"), F.lit(" ("), _num("coef", 3), F.lit(")")).alias("piece"),
    )
    per_dest = pieces.groupBy("destination").agg(
        F.array_sort(F.collect_list(F.struct("position", "piece"))).alias("items"),
        F.first("n").alias("n"),
    )
    text = F.concat(
        F.lit("top drivers → "),
        F.array_join(F.transform("items", lambda s: s["piece"]), "; "),
        F.lit(" [n="), F.col("n").cast("string"), F.lit("]"),
    )
    return _positioned(per_dest, "destination_drivers", [F.col("destination").asc_nulls_last()], F.col("destination"), text)


def country_lines(countries: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("avg_difficulty").desc_nulls_last(), F.col(COUNTRY).asc_nulls_last()]
    top = countries.orderBy(*order).limit(n)
    text = F.concat(
        F.lit("avg difficulty "), _num("avg_difficulty", 2), F.lit(", "),
        _num("pct_difficult", 1), F.lit("% flights Difficult."),
    )
    return _positioned(top, "countries", order, F.col(COUNTRY), text)


def insight_rows(
    dest_summary: DataFrame,
    drivers: DataFrame,
    top_drivers: DataFrame,
    countries: DataFrame | None,
) -> DataFrame:
    """The report's four data sections; destination drivers and countries are omitted when empty."""
    parts = [destination_lines(dest_summary), driver_lines(drivers), destination_driver_lines(top_drivers)]
    if countries is not None:
        parts.append(country_lines(countries))
    return reduce(DataFrame.unionByName, parts)
