"""Monthly panel assembly: fundamentals ratios, screens, derived factors and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.config import FUNDAMENTAL_FACTORS, GROWTH_COLUMNS, RATIO_COLUMNS
from factorpanel.functions.arith import finite_or_null, log_floor, safe_div
from factorpanel.operators.crosssection import median_fill, pct_rank, winsorize


def accounting_ratios(fin: DataFrame) -> DataFrame:
    """The seven accounting ratios, with the signed-infinity division rule."""
    return fin.withColumns({
        "roa": safe_div("net_income", "total_assets"),
        "roe": safe_div("net_income", "total_equity"),
        "operating_margin": safe_div("operating_income", "revenue"),
        "debt_to_equity": safe_div("total_debt", "total_equity"),
        "debt_to_assets": safe_div("total_debt", "total_assets"),
        "current_ratio": safe_div("current_assets", "current_liabilities"),
        "accrual_ratio": safe_div(F.col("net_income") - F.col("operating_cashflow"),
                                  F.col("total_assets")),
    })


def nonfinite_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """+-Infinity (and NaN) become null in the given (default: all double) columns."""
    cols = cols if cols is not None else [f.name for f in df.schema.fields
                                          if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: finite_or_null(c) for c in cols})


def market_cap(df: DataFrame, close: str = "close", shares: str = "shares_outstanding") -> DataFrame:
    """market_cap = close x shares; log_market_cap = ln(max(cap, 1))."""
    cap = F.col(close) * F.col(shares)
    return df.withColumns({"market_cap": cap}).withColumn(
        "log_market_cap", log_floor("market_cap", 1.0))


def market_cap_screen(df: DataFrame, floor: float = 300_000_000.0) -> DataFrame:
    """Keeps rows whose cap is strictly above the floor; unknown caps drop."""
    return df.where(F.col("market_cap") > F.lit(floor))


def clean_panel(df: DataFrame, clip_cols: Sequence[str], lo: float = 0.01,
                hi: float = 0.99, time: str = "date") -> DataFrame:
    """Per-date cleaning of the monthly panel: growth nulls become 0, ratio nulls the
    date's median, the factors are clipped to the date's quantiles, and every
    infinity finally becomes null."""
    df = df.fillna(0.0, subset=GROWTH_COLUMNS)
    df = median_fill(df, RATIO_COLUMNS, by=time)
    df = winsorize(df, clip_cols, by=time, lo=lo, hi=hi)
    return nonfinite_to_null(df)


def derived_factors(df: DataFrame, time: str = "date") -> DataFrame:
    """Reversal, quality spread, earnings quality, leverage growth, composite momentum
    and a return-on-capital proxy (operating margin times the descending rank of
    debt to assets within the date)."""
    ranked = pct_rank(df, "debt_to_assets", time, "__debt_rank", ascending=False)
    return ranked.withColumns({
        "mom_reversal": F.col("mom_3m") - F.col("mom_12m"),
        "quality_spread": F.col("roe") - F.col("roa"),
        "earnings_quality": -F.col("accrual_ratio"),
        "leverage_growth": F.col("debt_to_equity") * F.coalesce(F.col("asset_growth"), F.lit(0.0)),
        "mom_composite": (F.col("mom_3m") + F.col("mom_6m") + F.col("mom_12m")) / 3.0,
        "roic_proxy": F.col("operating_margin") * F.col("__debt_rank"),
    }).drop("__debt_rank")


def outperform_label(df: DataFrame, value: str = "fwd_6m_return", by=("date", "sector"),
                     out: str = "outperforms", keep_unlabelled: bool = False) -> DataFrame:
    """1 when the forward return is strictly above its (date, sector) median, else 0.

    Rows without a return are dropped after the median is taken (or kept with a
    null label when ``keep_unlabelled``).
    """
    m = F.median(value).over(Window.partitionBy(*by))
    labelled = df.withColumn(out, F.when(F.col(value).isNotNull(),
                                         (F.col(value) > m).cast("int")))
    return labelled if keep_unlabelled else labelled.where(F.col(value).isNotNull())


def fundamental_factors(fin: DataFrame, periods: int = 4, lo: float = 0.01,
                        hi: float = 0.99) -> DataFrame:
    """Ratios and growth, clipped to whole-table quantiles, nulls filled with the
    whole-table median, remaining infinities nulled.

    ``financials`` carries no sector, so the fill is global.  The quantiles
    and medians span every year, the test years included.
    """
    from factorpanel.operators.timeseries import yoy_growth
    df = yoy_growth(accounting_ratios(fin), periods=periods)
    df = winsorize(df, FUNDAMENTAL_FACTORS, by=None, lo=lo, hi=hi)
    df = median_fill(df, FUNDAMENTAL_FACTORS, by=None)
    return nonfinite_to_null(df, FUNDAMENTAL_FACTORS)


LEGACY_ALIASES = {"fwd_6m_return": "fwd_3m_return", "sector": "Sector"}


def conform_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    aliases: dict[str, str] = LEGACY_ALIASES) -> DataFrame:
    """Accepts older column names (``fwd_3m_return`` for an absent ``fwd_6m_return``,
    ``Sector`` for ``sector``) and selects the listed columns that exist."""
    for name, legacy in aliases.items():
        if name not in df.columns and legacy in df.columns:
            df = df.withColumnRenamed(legacy, name)
    return df.select(*[c for c in keep if c in df.columns]) if keep else df


def fill_defaults(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Constant fills per column (0 for returns, growth, topics and sentiment, 0.5 for
    the bullish and bearish shares), applied to the columns present."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def chronological_split(df: DataFrame, train_end, test_start, time: str = "date",
                        label: str = "fwd_6m_return", out: str = "split") -> DataFrame:
    """``train`` up to ``train_end``; ``test`` from ``test_start`` with a known label;
    other rows are left out.  Six-month labels of the last training months reach
    into the test period."""
    t = F.col(time)
    return df.withColumn(out, F.when(t <= F.lit(train_end), "train")
                         .when((t >= F.lit(test_start)) & F.col(label).isNotNull(), "test")
                         ).where(F.col(out).isNotNull())
