"""Defaults of the panel jobs.  Every operator takes these as parameters."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Financial fields and the us-gaap tags that feed each one, in order of preference.
FIELD_TAGS: dict[str, list[str]] = {
    "revenue": ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet"],
    "gross_profit": ["GrossProfit"],
    "operating_income": ["OperatingIncomeLoss"],
    "net_income": ["NetIncomeLoss"],
    "total_assets": ["Assets"],
    "current_assets": ["AssetsCurrent"],
    "current_liabilities": ["LiabilitiesCurrent"],
    "total_equity": ["StockholdersEquity"],
    "total_debt": ["LongTermDebt"],
    "operating_cashflow": ["NetCashProvidedByUsedInOperatingActivities"],
    "shares_outstanding": ["CommonStockSharesOutstanding"],
}
FINANCIAL_FIELDS = list(FIELD_TAGS)

# Legal boilerplate removed from filing text, as Java regular expressions
# matched case-insensitively, also inside words.
BOILERPLATE_PATTERNS: list[str] = [
    r"pursuant to",
    r"in accordance with",
    r"section \d+",
    r"exhibit \d+",
    r"form \d+[-\w]*",
    r"securities exchange act",
    r"herein by reference",
    r"registrant",
    r"signatur",
    r"officer's certificate",
    r"underwriting agreement",
    r"forward.looking statement",
    r"safe harbor",
    r"risk factor",
]

# Phrase scored when a filing has neither text nor a known item code.
NEUTRAL_ITEMS_TEXT = "company filing announcement"

RATIO_COLUMNS = ["roa", "roe", "operating_margin", "debt_to_equity", "debt_to_assets",
                 "current_ratio", "accrual_ratio"]
GROWTH_COLUMNS = ["revenue_yoy", "income_yoy", "asset_growth"]
FUNDAMENTAL_FACTORS = ["roa", "roe", "operating_margin", "debt_to_equity", "debt_to_assets",
                       "current_ratio", "revenue_yoy", "income_yoy", "asset_growth",
                       "accrual_ratio"]
PRICE_FACTORS = ["return", "mom_3m", "mom_6m", "mom_12m", "vol_6m"]
MOMENTUM_LAGS = {"return": 1, "mom_3m": 63, "mom_6m": 126, "mom_12m": 252}
N_TOPICS = 15
TOPIC_COLUMNS = [f"topic_{k}" for k in range(N_TOPICS)]
SENTIMENT_COLUMNS = ["sentiment_avg", "sentiment_bullish", "sentiment_bearish",
                     "sentiment_vol", "sentiment_count"]
DERIVED_FACTORS = ["mom_reversal", "quality_spread", "earnings_quality", "leverage_growth",
                   "mom_composite", "roic_proxy"]
RELATIVE_BASES = ["mom_3m", "mom_6m", "mom_12m", "vol_6m", "log_market_cap", "roa", "roe",
                  "mom_composite", "earnings_quality", "roic_proxy"]
RELATIVE_COLUMNS = [f"{c}_rel" for c in RELATIVE_BASES]
BASE_FEATURES = (["mom_3m", "mom_6m", "mom_12m", "vol_6m", "return"]
                 + FUNDAMENTAL_FACTORS + ["log_market_cap"] + SENTIMENT_COLUMNS + TOPIC_COLUMNS)
FEATURES = BASE_FEATURES + DERIVED_FACTORS + RELATIVE_COLUMNS

# Panel columns clipped per date in the monthly panel.
PANEL_CLIP_COLUMNS = FUNDAMENTAL_FACTORS + ["return", "mom_3m", "mom_6m", "mom_12m", "vol_6m",
                                            "log_market_cap"]


@dataclass(frozen=True)
class Settings:
    """Run parameters and their defaults."""

    min_year: int = 2010
    filings_per_ticker: int = 60
    market_cap_floor: float = 300_000_000.0
    min_tickers_per_date: int = 80
    train_end: _dt.date = _dt.date(2022, 12, 31)
    test_start: _dt.date = _dt.date(2023, 1, 1)
    horizon_months: int = 6
    half_life_months: float = 36.0
    trials: int = 50
    inner_folds: int = 3
    outer_folds: int = 8
    high_confidence: float = 0.60
    medium_confidence: float = 0.45
    winsor_lo: float = 0.01
    winsor_hi: float = 0.99
    n_topics: int = N_TOPICS
    vocabulary_size: int = 8000
    min_df: int = 3
    max_df: float = 0.85
    min_topic_docs: int = 50
    max_chars: int = 6000
    yoy_periods: int = 4
    vol_window: int = 126
    vol_min_periods: int = 20
    snapshot_min_rows: int = 20
    top_k: int = 5
    seed: int = 42
    importance_repeats: int = 10
    search_space: dict = field(default_factory=lambda: {
        "max_iter": (200, 600), "max_depth": (3, 6),
        "learning_rate": (0.02, 0.12), "min_leaf": (10, 60)})


# Settings that change the panel stages (1-6); the others only affect the model stages.
PANEL_FIELDS = ("min_year", "filings_per_ticker", "market_cap_floor", "horizon_months",
                "winsor_lo", "winsor_hi", "n_topics", "vocabulary_size", "min_df", "max_df",
                "min_topic_docs", "max_chars", "yoy_periods", "vol_window", "vol_min_periods")


def panel_part(settings: Settings) -> Settings:
    """The settings with every model-only field at its default, so runs that differ
    only in model settings share their panel stages."""
    from dataclasses import replace
    return replace(Settings(), **{f: getattr(settings, f) for f in PANEL_FIELDS})


def digest(settings: Settings) -> str:
    import hashlib
    return hashlib.sha1(repr(settings).encode()).hexdigest()[:8]
