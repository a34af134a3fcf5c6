"""XBRL company facts -> quarterly financials.

Facts arrive one row per (cik, taxonomy, tag, unit) with the data points as
an array in payload order.  Tag and unit choice are small grouped
aggregates; the points are exploded with their positions only for the chosen
(tag, unit) rows, and the pivot to one column per field takes the last
counting point of each (ticker, period end, field).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.config import FIELD_TAGS


def field_map_frame(spark: SparkSession,
                    field_tags: Mapping[str, Sequence[str]] = FIELD_TAGS) -> DataFrame:
    """(field, tag, priority) from an ordered field -> tags mapping."""
    rows = [(f, t, i) for f, tags in field_tags.items() for i, t in enumerate(tags)]
    return spark.createDataFrame(rows, "field string, tag string, priority int")


def chosen_fact_rows(facts: DataFrame, universe: DataFrame, field_map: DataFrame) -> DataFrame:
    """Per universe ticker and field, the one facts row to read.

    The first tag (by priority) having any us-gaap row wins, even if it yields
    no usable point; of that tag, USD when its points are non-empty, else
    shares when non-empty, else the lowest ``unit_pos``.
    """
    gaap = facts.where(F.col("taxonomy") == "us-gaap").select(
        "cik", "tag", "unit", "unit_pos", "points")
    tickers = universe.select("ticker", F.col("cik").cast("long").alias("cik"))
    tagged = gaap.join(F.broadcast(field_map), "tag")
    nonempty = F.coalesce(F.size("points"), F.lit(0)) > 0
    unit_rank = (F.when((F.col("unit") == "USD") & nonempty, F.lit(-2))
                 .when((F.col("unit") == "shares") & nonempty, F.lit(-1))
                 .otherwise(F.col("unit_pos")))
    best = (tagged.groupBy("cik", "field")
            .agg(F.min(F.struct("priority", unit_rank.alias("unit_rank"), "unit")).alias("b"))
            .select("cik", "field", F.col("b.priority").alias("priority"),
                    F.col("b.unit").alias("unit")))
    chosen = tagged.join(best, ["cik", "field", "priority", "unit"], "left_semi")
    return tickers.join(chosen, "cik")


def xbrl_quarterly_points(chosen: DataFrame, min_year: int = 2010,
                          with_filed: bool = False) -> DataFrame:
    """The counting points of the chosen rows: form exactly '10-Q', a non-empty end,
    and fy null, 0 or at least ``min_year``.  ``pos`` is the 0-based array position.
    The filing day, as landed, is added on request."""
    pts = chosen.select("ticker", "field", "tag", "unit",
                        F.posexplode("points").alias("pos", "p"))
    fy = F.col("p.fy")
    keep = ((F.col("p.form") == "10-Q") & F.col("p.end").isNotNull() & (F.col("p.end") != "")
            & (fy.isNull() | (fy == 0) | (fy >= min_year)))
    return pts.where(keep).select(
        "ticker", "field", "tag", "unit", F.col("pos").cast("int"),
        F.col("p.end").alias("end"), F.col("p.val").alias("val"),
        F.col("p.fy").cast("int").alias("fy"), F.col("p.form").alias("form"),
        *([F.col("p.filed").alias("filed")] if with_filed else []))


def pivot_financials(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per (ticker, period end), one column per field: the last counting point
    in array order wins, even with a null value.  Rows without revenue drop."""
    wide = (points.groupBy("ticker", F.try_to_date(F.col("end")).alias("report_date"))
            .pivot("field", list(fields))
            .agg(F.max_by("val", "pos")))
    for f in fields:
        if f not in wide.columns:
            wide = wide.withColumn(f, F.lit(None).cast("double"))
    return (wide.where(F.col("revenue").isNotNull() & F.col("report_date").isNotNull())
            .select("ticker", "report_date", *[F.col(f).cast("double") for f in fields]))
