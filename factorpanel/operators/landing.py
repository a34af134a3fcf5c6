"""Checks of the landed tables: the rows that a run would silently lose or misread."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.arith import finite_or_null


def _trimmed(name: str) -> Column:
    return F.btrim(F.coalesce(F.col(name), F.lit("")), F.lit(" \t\r\n"))


def _known(df: DataFrame, key: Column, values: DataFrame) -> DataFrame:
    """``df`` with ``__known``: whether ``key`` is among the one column of ``values``."""
    values = values.distinct().toDF("__value").withColumn("__found", F.lit(True))
    return df.withColumn("__key", key).join(values, F.col("__key") == F.col("__value"), "left").withColumn(
        "__known", F.coalesce("__found", F.lit(False)))


def _usual_spelling(sectors: DataFrame) -> DataFrame:
    """``sectors`` with ``__usual``: the most frequent spelling of the row's sector, of equally frequent ones the first."""
    key = F.lower(_trimmed("sector"))
    counts = sectors.where(_trimmed("sector") != "").groupBy(key.alias("__name"), "sector").count()
    usual = counts.groupBy("__name").agg(F.min(F.struct(-F.col("count"), "sector"))["sector"].alias("__usual"))
    return sectors.join(usual, key == F.col("__name"), "left")


def flagged_tables(landed: Mapping[str, DataFrame], universe: DataFrame) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per table its rows, with what the checks need, and the condition of each check's failing rows."""
    tickers = universe.select("ticker")
    real_day = F.col("filing_date").rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date("filing_date").isNotNull()
    close = finite_or_null("close")
    return {
        "index_members": (
            _known(landed["index_members"], F.regexp_replace("symbol", r"\.", "-"), tickers),
            {"no_company": ~F.col("__known")}),
        "ticker_sectors": (
            _usual_spelling(landed["ticker_sectors"]),
            {"no_sector": _trimmed("sector") == "", "odd_spelling": F.col("sector") != F.col("__usual")}),
        "daily_quotes": (
            _known(landed["daily_quotes"], F.col("ticker"), tickers),
            {"no_company": ~F.col("__known"), "bad_close": close.isNull() | (close <= 0)}),
        "filings": (
            landed["filings"],
            {"bad_date": ~F.coalesce(real_day, F.lit(False)),
             "odd_form": (F.col("form") != "8-K") & (F.upper(_trimmed("form")) == "8-K")}),
        "filing_documents": (landed["filing_documents"], {"empty": _trimmed("html") == ""}),
        "text_cache": (
            _known(landed["text_cache"], F.btrim("accession", F.lit(" \t\r\n")), landed["filings"].select("accession")),
            {"no_filing": ~F.col("__known")}),
    }


def failing_rows(landed: Mapping[str, DataFrame], universe: DataFrame) -> DataFrame:
    """(table_name, check_name, content): each failing row as JSON, once per check that it fails.

    The checks are: index symbols and quotes without a company of ``universe``; sectors that
    are missing, or spelled unlike most; closes that are no positive number; filing dates
    that are no day written YYYY-MM-DD; 8-K forms in another spelling; documents without
    text; cached texts without a filing.  A row repeated in a table is repeated here.
    """
    out = None
    for name, (rows, checks) in flagged_tables(landed, universe).items():
        failed = F.array_compact(F.array(*[F.when(bad, F.lit(check)) for check, bad in checks.items()]))
        content = F.to_json(F.struct(*landed[name].columns), {"ignoreNullFields": "false"})
        found = rows.select(F.lit(name).alias("table_name"), failed.alias("__failed"), content.alias("content")).where(
            F.size("__failed") > 0).select("table_name", F.explode("__failed").alias("check_name"), "content")
        out = found if out is None else out.unionAll(found)
    return out


def audit(landed: Mapping[str, DataFrame], universe: DataFrame, failing: DataFrame) -> DataFrame:
    """(table_name, check_name, rows_total, rows_bad) for every check, also one that no row fails."""
    out = None
    for name, (_, checks) in flagged_tables(landed, universe).items():
        total = landed[name].agg(F.count(F.lit(1)).alias("rows_total")).select(
            F.lit(name).alias("table_name"), F.explode(F.array(*map(F.lit, checks))).alias("check_name"), "rows_total")
        out = total if out is None else out.unionAll(total)
    bad = failing.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("rows_bad"))
    return out.join(bad, ["table_name", "check_name"], "left").fillna(0, ["rows_bad"])
