-- Each ticker-month with the whole latest fundamental row whose period ended by the
-- month end.
WITH directory AS (
    SELECT ticker, arg_max(cik, entry_no) AS cik FROM issuers GROUP BY ticker
), universe AS (
    SELECT d.ticker, d.cik
    FROM (SELECT DISTINCT replace(symbol, '.', '-') AS ticker FROM index_members) s
    JOIN directory d ON s.ticker = d.ticker
), field_tags(field, tag, priority) AS (
    VALUES ('revenue', 'Revenues', 0),
           ('revenue', 'RevenueFromContractWithCustomerExcludingAssessedTax', 1),
           ('revenue', 'SalesRevenueNet', 2),
           ('gross_profit', 'GrossProfit', 0),
           ('operating_income', 'OperatingIncomeLoss', 0),
           ('net_income', 'NetIncomeLoss', 0),
           ('total_assets', 'Assets', 0),
           ('current_assets', 'AssetsCurrent', 0),
           ('current_liabilities', 'LiabilitiesCurrent', 0),
           ('total_equity', 'StockholdersEquity', 0),
           ('total_debt', 'LongTermDebt', 0),
           ('operating_cashflow', 'NetCashProvidedByUsedInOperatingActivities', 0),
           ('shares_outstanding', 'CommonStockSharesOutstanding', 0)
), tagged AS (
    SELECT f.cik, m.field, m.tag, m.priority, f.unit, f.unit_pos, f.points
    FROM company_facts f JOIN field_tags m ON f.tag = m.tag
    WHERE f.taxonomy = 'us-gaap'
), chosen AS (
    SELECT *, row_number() OVER (
        PARTITION BY cik, field
        ORDER BY priority,
                 CASE WHEN unit = 'USD' AND len(points) > 0 THEN -2
                      WHEN unit = 'shares' AND len(points) > 0 THEN -1
                      ELSE unit_pos END, unit) AS rn
    FROM tagged
), points AS (
    SELECT u.ticker, c.field, c.tag, c.unit,
           generate_subscripts(c.points, 1) - 1 AS pos, unnest(c.points) AS p
    FROM chosen c JOIN universe u ON c.cik = u.cik
    WHERE c.rn = 1
), counted AS (
    SELECT ticker, field, pos, p."end" AS period_end, p.val AS val
    FROM points
    WHERE p.form = '10-Q' AND p."end" IS NOT NULL AND p."end" <> ''
      AND (p.fy IS NULL OR p.fy = 0 OR p.fy >= 2010)
), latest AS (
    SELECT ticker, TRY_CAST(period_end AS DATE) AS report_date, field,
           arg_max_null(val, pos) AS val
    FROM counted GROUP BY ticker, TRY_CAST(period_end AS DATE), field
), financials AS (
    SELECT ticker, report_date,
           max(CASE WHEN field = 'revenue' THEN val END) AS revenue,
           max(CASE WHEN field = 'gross_profit' THEN val END) AS gross_profit,
           max(CASE WHEN field = 'operating_income' THEN val END) AS operating_income,
           max(CASE WHEN field = 'net_income' THEN val END) AS net_income,
           max(CASE WHEN field = 'total_assets' THEN val END) AS total_assets,
           max(CASE WHEN field = 'current_assets' THEN val END) AS current_assets,
           max(CASE WHEN field = 'current_liabilities' THEN val END) AS current_liabilities,
           max(CASE WHEN field = 'total_equity' THEN val END) AS total_equity,
           max(CASE WHEN field = 'total_debt' THEN val END) AS total_debt,
           max(CASE WHEN field = 'operating_cashflow' THEN val END) AS operating_cashflow,
           max(CASE WHEN field = 'shares_outstanding' THEN val END) AS shares_outstanding
    FROM latest WHERE report_date IS NOT NULL
    GROUP BY ticker, report_date
), fin AS (
    SELECT * FROM financials WHERE revenue IS NOT NULL
), ratios AS (
    SELECT *,
           CASE WHEN net_income IS NULL OR total_assets IS NULL THEN NULL WHEN total_assets <> 0 THEN net_income / total_assets WHEN net_income <> 0 THEN sign(net_income) * 'inf'::DOUBLE END AS roa,
           CASE WHEN net_income IS NULL OR total_equity IS NULL THEN NULL WHEN total_equity <> 0 THEN net_income / total_equity WHEN net_income <> 0 THEN sign(net_income) * 'inf'::DOUBLE END AS roe,
           CASE WHEN operating_income IS NULL OR revenue IS NULL THEN NULL WHEN revenue <> 0 THEN operating_income / revenue WHEN operating_income <> 0 THEN sign(operating_income) * 'inf'::DOUBLE END AS operating_margin,
           CASE WHEN total_debt IS NULL OR total_equity IS NULL THEN NULL WHEN total_equity <> 0 THEN total_debt / total_equity WHEN total_debt <> 0 THEN sign(total_debt) * 'inf'::DOUBLE END AS debt_to_equity,
           CASE WHEN total_debt IS NULL OR total_assets IS NULL THEN NULL WHEN total_assets <> 0 THEN total_debt / total_assets WHEN total_debt <> 0 THEN sign(total_debt) * 'inf'::DOUBLE END AS debt_to_assets,
           CASE WHEN current_assets IS NULL OR current_liabilities IS NULL THEN NULL WHEN current_liabilities <> 0 THEN current_assets / current_liabilities WHEN current_assets <> 0 THEN sign(current_assets) * 'inf'::DOUBLE END AS current_ratio,
           CASE WHEN (net_income - operating_cashflow) IS NULL OR total_assets IS NULL THEN NULL WHEN total_assets <> 0 THEN (net_income - operating_cashflow) / total_assets WHEN (net_income - operating_cashflow) <> 0 THEN sign((net_income - operating_cashflow)) * 'inf'::DOUBLE END AS accrual_ratio
    FROM fin
),
filled AS (
    SELECT *,
           last_value(revenue IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_revenue,
           last_value(net_income IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_net_income,
           last_value(total_assets IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_total_assets
    FROM ratios
), growth AS (
    SELECT *,
           (CASE WHEN ff_revenue IS NULL OR lag(ff_revenue, 4) OVER w IS NULL THEN NULL WHEN lag(ff_revenue, 4) OVER w <> 0 THEN ff_revenue / lag(ff_revenue, 4) OVER w WHEN ff_revenue <> 0 THEN sign(ff_revenue) * 'inf'::DOUBLE END) - 1 AS revenue_yoy,
           (CASE WHEN ff_net_income IS NULL OR lag(ff_net_income, 4) OVER w IS NULL THEN NULL WHEN lag(ff_net_income, 4) OVER w <> 0 THEN ff_net_income / lag(ff_net_income, 4) OVER w WHEN ff_net_income <> 0 THEN sign(ff_net_income) * 'inf'::DOUBLE END) - 1 AS income_yoy,
           (CASE WHEN ff_total_assets IS NULL OR lag(ff_total_assets, 4) OVER w IS NULL THEN NULL WHEN lag(ff_total_assets, 4) OVER w <> 0 THEN ff_total_assets / lag(ff_total_assets, 4) OVER w WHEN ff_total_assets <> 0 THEN sign(ff_total_assets) * 'inf'::DOUBLE END) - 1 AS asset_growth
    FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY report_date)
),
b AS (
    SELECT quantile_cont(roa, 0.01) AS roa_lo, quantile_cont(roa, 0.99) AS roa_hi,
           quantile_cont(roe, 0.01) AS roe_lo, quantile_cont(roe, 0.99) AS roe_hi,
           quantile_cont(operating_margin, 0.01) AS operating_margin_lo, quantile_cont(operating_margin, 0.99) AS operating_margin_hi,
           quantile_cont(debt_to_equity, 0.01) AS debt_to_equity_lo, quantile_cont(debt_to_equity, 0.99) AS debt_to_equity_hi,
           quantile_cont(debt_to_assets, 0.01) AS debt_to_assets_lo, quantile_cont(debt_to_assets, 0.99) AS debt_to_assets_hi,
           quantile_cont(current_ratio, 0.01) AS current_ratio_lo, quantile_cont(current_ratio, 0.99) AS current_ratio_hi,
           quantile_cont(revenue_yoy, 0.01) AS revenue_yoy_lo, quantile_cont(revenue_yoy, 0.99) AS revenue_yoy_hi,
           quantile_cont(income_yoy, 0.01) AS income_yoy_lo, quantile_cont(income_yoy, 0.99) AS income_yoy_hi,
           quantile_cont(asset_growth, 0.01) AS asset_growth_lo, quantile_cont(asset_growth, 0.99) AS asset_growth_hi,
           quantile_cont(accrual_ratio, 0.01) AS accrual_ratio_lo, quantile_cont(accrual_ratio, 0.99) AS accrual_ratio_hi
    FROM growth
),
clipped AS (
    SELECT g.ticker, g.report_date, g.revenue, g.gross_profit, g.operating_income, g.net_income, g.total_assets, g.current_assets, g.current_liabilities, g.total_equity, g.total_debt, g.operating_cashflow, g.shares_outstanding,
           CASE WHEN roa IS NULL THEN NULL WHEN b.roa_lo IS NOT NULL AND NOT isnan(b.roa_lo) AND roa < b.roa_lo THEN b.roa_lo WHEN b.roa_hi IS NOT NULL AND NOT isnan(b.roa_hi) AND roa > b.roa_hi THEN b.roa_hi ELSE roa END AS roa,
           CASE WHEN roe IS NULL THEN NULL WHEN b.roe_lo IS NOT NULL AND NOT isnan(b.roe_lo) AND roe < b.roe_lo THEN b.roe_lo WHEN b.roe_hi IS NOT NULL AND NOT isnan(b.roe_hi) AND roe > b.roe_hi THEN b.roe_hi ELSE roe END AS roe,
           CASE WHEN operating_margin IS NULL THEN NULL WHEN b.operating_margin_lo IS NOT NULL AND NOT isnan(b.operating_margin_lo) AND operating_margin < b.operating_margin_lo THEN b.operating_margin_lo WHEN b.operating_margin_hi IS NOT NULL AND NOT isnan(b.operating_margin_hi) AND operating_margin > b.operating_margin_hi THEN b.operating_margin_hi ELSE operating_margin END AS operating_margin,
           CASE WHEN debt_to_equity IS NULL THEN NULL WHEN b.debt_to_equity_lo IS NOT NULL AND NOT isnan(b.debt_to_equity_lo) AND debt_to_equity < b.debt_to_equity_lo THEN b.debt_to_equity_lo WHEN b.debt_to_equity_hi IS NOT NULL AND NOT isnan(b.debt_to_equity_hi) AND debt_to_equity > b.debt_to_equity_hi THEN b.debt_to_equity_hi ELSE debt_to_equity END AS debt_to_equity,
           CASE WHEN debt_to_assets IS NULL THEN NULL WHEN b.debt_to_assets_lo IS NOT NULL AND NOT isnan(b.debt_to_assets_lo) AND debt_to_assets < b.debt_to_assets_lo THEN b.debt_to_assets_lo WHEN b.debt_to_assets_hi IS NOT NULL AND NOT isnan(b.debt_to_assets_hi) AND debt_to_assets > b.debt_to_assets_hi THEN b.debt_to_assets_hi ELSE debt_to_assets END AS debt_to_assets,
           CASE WHEN current_ratio IS NULL THEN NULL WHEN b.current_ratio_lo IS NOT NULL AND NOT isnan(b.current_ratio_lo) AND current_ratio < b.current_ratio_lo THEN b.current_ratio_lo WHEN b.current_ratio_hi IS NOT NULL AND NOT isnan(b.current_ratio_hi) AND current_ratio > b.current_ratio_hi THEN b.current_ratio_hi ELSE current_ratio END AS current_ratio,
           CASE WHEN revenue_yoy IS NULL THEN NULL WHEN b.revenue_yoy_lo IS NOT NULL AND NOT isnan(b.revenue_yoy_lo) AND revenue_yoy < b.revenue_yoy_lo THEN b.revenue_yoy_lo WHEN b.revenue_yoy_hi IS NOT NULL AND NOT isnan(b.revenue_yoy_hi) AND revenue_yoy > b.revenue_yoy_hi THEN b.revenue_yoy_hi ELSE revenue_yoy END AS revenue_yoy,
           CASE WHEN income_yoy IS NULL THEN NULL WHEN b.income_yoy_lo IS NOT NULL AND NOT isnan(b.income_yoy_lo) AND income_yoy < b.income_yoy_lo THEN b.income_yoy_lo WHEN b.income_yoy_hi IS NOT NULL AND NOT isnan(b.income_yoy_hi) AND income_yoy > b.income_yoy_hi THEN b.income_yoy_hi ELSE income_yoy END AS income_yoy,
           CASE WHEN asset_growth IS NULL THEN NULL WHEN b.asset_growth_lo IS NOT NULL AND NOT isnan(b.asset_growth_lo) AND asset_growth < b.asset_growth_lo THEN b.asset_growth_lo WHEN b.asset_growth_hi IS NOT NULL AND NOT isnan(b.asset_growth_hi) AND asset_growth > b.asset_growth_hi THEN b.asset_growth_hi ELSE asset_growth END AS asset_growth,
           CASE WHEN accrual_ratio IS NULL THEN NULL WHEN b.accrual_ratio_lo IS NOT NULL AND NOT isnan(b.accrual_ratio_lo) AND accrual_ratio < b.accrual_ratio_lo THEN b.accrual_ratio_lo WHEN b.accrual_ratio_hi IS NOT NULL AND NOT isnan(b.accrual_ratio_hi) AND accrual_ratio > b.accrual_ratio_hi THEN b.accrual_ratio_hi ELSE accrual_ratio END AS accrual_ratio
    FROM growth g, b
), medians AS (
    SELECT median(roa) AS roa_m, median(roe) AS roe_m, median(operating_margin) AS operating_margin_m, median(debt_to_equity) AS debt_to_equity_m, median(debt_to_assets) AS debt_to_assets_m, median(current_ratio) AS current_ratio_m, median(revenue_yoy) AS revenue_yoy_m, median(income_yoy) AS income_yoy_m, median(asset_growth) AS asset_growth_m, median(accrual_ratio) AS accrual_ratio_m
    FROM clipped
), imputed AS (
    SELECT c.ticker, c.report_date, c.revenue, c.gross_profit, c.operating_income, c.net_income, c.total_assets, c.current_assets, c.current_liabilities, c.total_equity, c.total_debt, c.operating_cashflow, c.shares_outstanding,
           coalesce(c.roa, m.roa_m) AS roa,
           coalesce(c.roe, m.roe_m) AS roe,
           coalesce(c.operating_margin, m.operating_margin_m) AS operating_margin,
           coalesce(c.debt_to_equity, m.debt_to_equity_m) AS debt_to_equity,
           coalesce(c.debt_to_assets, m.debt_to_assets_m) AS debt_to_assets,
           coalesce(c.current_ratio, m.current_ratio_m) AS current_ratio,
           coalesce(c.revenue_yoy, m.revenue_yoy_m) AS revenue_yoy,
           coalesce(c.income_yoy, m.income_yoy_m) AS income_yoy,
           coalesce(c.asset_growth, m.asset_growth_m) AS asset_growth,
           coalesce(c.accrual_ratio, m.accrual_ratio_m) AS accrual_ratio
    FROM clipped c, medians m
), fundamentals AS (
    SELECT ticker, report_date, revenue, gross_profit, operating_income, net_income, total_assets, current_assets, current_liabilities, total_equity, total_debt, operating_cashflow, shares_outstanding,
       CASE WHEN isinf(roa) OR isnan(roa) THEN NULL ELSE roa END AS roa,
       CASE WHEN isinf(roe) OR isnan(roe) THEN NULL ELSE roe END AS roe,
       CASE WHEN isinf(operating_margin) OR isnan(operating_margin) THEN NULL ELSE operating_margin END AS operating_margin,
       CASE WHEN isinf(debt_to_equity) OR isnan(debt_to_equity) THEN NULL ELSE debt_to_equity END AS debt_to_equity,
       CASE WHEN isinf(debt_to_assets) OR isnan(debt_to_assets) THEN NULL ELSE debt_to_assets END AS debt_to_assets,
       CASE WHEN isinf(current_ratio) OR isnan(current_ratio) THEN NULL ELSE current_ratio END AS current_ratio,
       CASE WHEN isinf(accrual_ratio) OR isnan(accrual_ratio) THEN NULL ELSE accrual_ratio END AS accrual_ratio,
       CASE WHEN isinf(revenue_yoy) OR isnan(revenue_yoy) THEN NULL ELSE revenue_yoy END AS revenue_yoy,
       CASE WHEN isinf(income_yoy) OR isnan(income_yoy) THEN NULL ELSE income_yoy END AS income_yoy,
       CASE WHEN isinf(asset_growth) OR isnan(asset_growth) THEN NULL ELSE asset_growth END AS asset_growth
FROM imputed
), q AS (
    SELECT ticker, trade_date, close, volume, loaded_at,
           (close IS NOT NULL AND NOT isnan(close)) AS usable
    FROM daily_quotes
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, trade_date
        ORDER BY loaded_at DESC, usable DESC,
                 CASE WHEN usable THEN close END DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM q
), prices AS (
    SELECT ticker, trade_date AS date, close, volume FROM ranked WHERE rn = 1 AND usable
), monthly AS (
    SELECT ticker, last_day(date) AS date,
           arg_max(close, CASE WHEN close IS NOT NULL THEN date END) AS close,
           arg_max(volume, CASE WHEN volume IS NOT NULL THEN date END) AS volume
    FROM prices GROUP BY ticker, last_day(date)
), spine AS (
    SELECT ticker, CAST(last_day(m) AS DATE) AS date
    FROM (SELECT ticker, unnest(range(date_trunc('month', min(date)),
                                      date_trunc('month', max(date)) + INTERVAL 1 MONTH,
                                      INTERVAL 1 MONTH)) AS m
          FROM prices GROUP BY ticker)
), month_end AS (
    SELECT s.ticker, s.date, m.close, m.volume
FROM spine s LEFT JOIN monthly m ON s.ticker = m.ticker AND s.date = m.date
)
SELECT l.ticker, l.date, l.close, r.report_date, r.shares_outstanding, r.roa, r.roe, r.operating_margin, r.debt_to_equity, r.debt_to_assets, r.current_ratio, r.revenue_yoy, r.income_yoy, r.asset_growth, r.accrual_ratio
FROM month_end l ASOF LEFT JOIN fundamentals r ON l.ticker = r.ticker AND l.date >= r.report_date
