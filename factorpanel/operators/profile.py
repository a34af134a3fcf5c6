"""Run checks: table profiles, missing-value rates, value shares and stop conditions.

Each check is a single aggregate pass over its table; only the one-row (or
one-row-per-value) results are small enough to be printed or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_profile(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows, distinct tickers and first/last date per (stage, table, date column)."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                    F.countDistinct("ticker").cast("long").alias("tickers"),
                    F.min(time).cast("date").alias("first_date"),
                    F.max(time).cast("date").alias("last_date"))
             .select(F.lit(stage).alias("stage"), "rows", "tickers", "first_date", "last_date")
             for stage, df, time in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_rates(df: DataFrame, stage: str, above: float) -> DataFrame:
    """Share of null (or NaN) values per column, listed when strictly above ``above``."""
    fields = df.schema.fields

    def missing(f):
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    rates = df.agg(*[F.avg(missing(f).cast("double")).alias(f.name) for f in fields])
    stacked = rates.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").alias("null_rate"))
        for f in fields])).alias("r"))
    return (stacked.select(F.lit(stage).alias("stage"), "r.column", "r.null_rate")
            .where(F.col("null_rate") > above))


def value_shares(df: DataFrame, col: str, measure: str) -> DataFrame:
    """Count and share of each distinct value of ``col``, values as text."""
    counts = df.groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    # the window spans the small table of distinct values, not the rows
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.lit(measure).alias("measure"), "value",
                         F.col("n").cast("long"), (F.col("n") / total).alias("share"))


def quality_gates(financials: DataFrame, kept_filings: DataFrame,
                  dataset: DataFrame) -> DataFrame:
    """The stop conditions of a run: financials present, median total assets above
    1,000, filings kept, label column present.  One row per gate."""
    spark = financials.sparkSession
    fin = financials.agg(F.count(F.lit(1)).alias("n"), F.median("total_assets").alias("m")).first()
    n_filings = kept_filings.limit(1).count() if kept_filings is not None else 0
    n_kept = kept_filings.count() if n_filings else 0
    label = 1.0 if "fwd_6m_return" in dataset.columns else 0.0
    rows = [("financials_not_empty", float(fin["n"]), fin["n"] > 0),
            ("median_assets_above_1000", None if fin["m"] is None else float(fin["m"]),
             fin["m"] is not None and fin["m"] > 1000),
            ("filings_not_empty", float(n_kept), n_kept > 0),
            ("label_present", label, label == 1.0)]
    return spark.createDataFrame(rows, "gate string, value double, passed boolean")


def enforce_gates(gates: DataFrame) -> None:
    """Raises when any gate fails."""
    failed = [r["gate"] for r in gates.where(~F.col("passed")).collect()]
    if failed:
        raise RuntimeError(f"quality gates failed: {', '.join(failed)}")


def distinct_tickers(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Sorted distinct keys of a table."""
    return df.select(key).distinct().orderBy(key)
