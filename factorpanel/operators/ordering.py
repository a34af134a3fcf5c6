"""Positions in an order without sending a whole group to one task.

A ``row_number`` over ``partitionBy(group)`` sorts each group in a single
task; when one group holds a large share of the rows (a structured-note
issuer with most of the filings, a score table ranked as one group), that task
becomes the job.  Here the order is coarsened into buckets by a monotone
expression (a month of the ordering timestamp, the ordering date itself, a
score band): rows are numbered inside each (group, bucket), and each bucket is
offset by the row counts of the group's earlier buckets.  The offsets come
from a small table of (group, bucket) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_position(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                      bucket: Column, out: str = "pos", descending: bool = False,
                      zero_based: bool = False) -> DataFrame:
    """Adds ``out`` = position of each row within ``by`` in ``order``.

    ``bucket`` must be monotone in ``order``: non-decreasing when ``order`` is
    ascending, or, with ``descending=True``, ``order`` sorts descending and the
    bucket value must not increase along it.  Rows of a bucket are numbered by
    ``row_number`` over ``(by, bucket)``; earlier buckets' counts are added.
    """
    by = list(by)
    staged = df.withColumn("__bucket", bucket)
    counts = staged.groupBy(*by, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    bucket_order = F.col("__bucket").desc() if descending else F.col("__bucket").asc()
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(
            (Window.partitionBy(*by) if by else Window).orderBy(bucket_order)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy(*by, "__bucket").orderBy(*order))
    numbered = staged.withColumn("__local", local)
    base = 0 if zero_based else 1
    return (numbered.join(offsets.select(*by, "__bucket", "__offset"), [*by, "__bucket"])
            .withColumn(out, (F.col("__offset") + F.col("__local") - 1 + base).cast("long"))
            .drop("__bucket", "__local", "__offset"))
