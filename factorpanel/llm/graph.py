"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from factorpanel.llm.storage import stored


def _to_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Points each neighbour at the lowest id of its neighbourhood."""
    near = links
    if both_ways:
        near = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = near.groupBy("high").agg(F.min("low").alias("least"))
    lowest = lowest.select("high", F.least("high", "least").alias("least"))
    moved = near.join(lowest, "high")
    if both_ways:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            lowest.select("high", F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id of ``links`` but each component's own lowest id.

    ``links`` has two id columns; order, repeats and self-links don't matter. Rounds
    alternate between pointing larger neighbours at the lowest id of a neighbourhood
    and doing the same for smaller ones, until nothing moves; their number grows with
    the logarithm of a component's size. Only link rows move between machines, and each
    round's links are written to the shared folder.
    """
    a, b = links.columns[:2]
    now = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .where("high > low").distinct(), "links")
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("high", "low")))
    before = None
    while (state := now.select(mark).first()[0]) != before:
        before = state
        now = stored(_to_lowest(_to_lowest(now, True), False), "links")
    return now.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
