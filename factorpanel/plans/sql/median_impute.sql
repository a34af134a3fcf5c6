-- Clipped ratios; nulls take the median of the same non-null sector, else the
-- whole-table median.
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
b AS (
    SELECT quantile_cont(roa, 0.01) AS roa_lo, quantile_cont(roa, 0.99) AS roa_hi,
           quantile_cont(roe, 0.01) AS roe_lo, quantile_cont(roe, 0.99) AS roe_hi,
           quantile_cont(operating_margin, 0.01) AS operating_margin_lo, quantile_cont(operating_margin, 0.99) AS operating_margin_hi,
           quantile_cont(debt_to_equity, 0.01) AS debt_to_equity_lo, quantile_cont(debt_to_equity, 0.99) AS debt_to_equity_hi,
           quantile_cont(debt_to_assets, 0.01) AS debt_to_assets_lo, quantile_cont(debt_to_assets, 0.99) AS debt_to_assets_hi,
           quantile_cont(current_ratio, 0.01) AS current_ratio_lo, quantile_cont(current_ratio, 0.99) AS current_ratio_hi,
           quantile_cont(accrual_ratio, 0.01) AS accrual_ratio_lo, quantile_cont(accrual_ratio, 0.99) AS accrual_ratio_hi
    FROM ratios
),
clipped AS (
    SELECT r.ticker, r.report_date,
           CASE WHEN roa IS NULL THEN NULL WHEN b.roa_lo IS NOT NULL AND NOT isnan(b.roa_lo) AND roa < b.roa_lo THEN b.roa_lo WHEN b.roa_hi IS NOT NULL AND NOT isnan(b.roa_hi) AND roa > b.roa_hi THEN b.roa_hi ELSE roa END AS roa,
           CASE WHEN roe IS NULL THEN NULL WHEN b.roe_lo IS NOT NULL AND NOT isnan(b.roe_lo) AND roe < b.roe_lo THEN b.roe_lo WHEN b.roe_hi IS NOT NULL AND NOT isnan(b.roe_hi) AND roe > b.roe_hi THEN b.roe_hi ELSE roe END AS roe,
           CASE WHEN operating_margin IS NULL THEN NULL WHEN b.operating_margin_lo IS NOT NULL AND NOT isnan(b.operating_margin_lo) AND operating_margin < b.operating_margin_lo THEN b.operating_margin_lo WHEN b.operating_margin_hi IS NOT NULL AND NOT isnan(b.operating_margin_hi) AND operating_margin > b.operating_margin_hi THEN b.operating_margin_hi ELSE operating_margin END AS operating_margin,
           CASE WHEN debt_to_equity IS NULL THEN NULL WHEN b.debt_to_equity_lo IS NOT NULL AND NOT isnan(b.debt_to_equity_lo) AND debt_to_equity < b.debt_to_equity_lo THEN b.debt_to_equity_lo WHEN b.debt_to_equity_hi IS NOT NULL AND NOT isnan(b.debt_to_equity_hi) AND debt_to_equity > b.debt_to_equity_hi THEN b.debt_to_equity_hi ELSE debt_to_equity END AS debt_to_equity,
           CASE WHEN debt_to_assets IS NULL THEN NULL WHEN b.debt_to_assets_lo IS NOT NULL AND NOT isnan(b.debt_to_assets_lo) AND debt_to_assets < b.debt_to_assets_lo THEN b.debt_to_assets_lo WHEN b.debt_to_assets_hi IS NOT NULL AND NOT isnan(b.debt_to_assets_hi) AND debt_to_assets > b.debt_to_assets_hi THEN b.debt_to_assets_hi ELSE debt_to_assets END AS debt_to_assets,
           CASE WHEN current_ratio IS NULL THEN NULL WHEN b.current_ratio_lo IS NOT NULL AND NOT isnan(b.current_ratio_lo) AND current_ratio < b.current_ratio_lo THEN b.current_ratio_lo WHEN b.current_ratio_hi IS NOT NULL AND NOT isnan(b.current_ratio_hi) AND current_ratio > b.current_ratio_hi THEN b.current_ratio_hi ELSE current_ratio END AS current_ratio,
           CASE WHEN accrual_ratio IS NULL THEN NULL WHEN b.accrual_ratio_lo IS NOT NULL AND NOT isnan(b.accrual_ratio_lo) AND accrual_ratio < b.accrual_ratio_lo THEN b.accrual_ratio_lo WHEN b.accrual_ratio_hi IS NOT NULL AND NOT isnan(b.accrual_ratio_hi) AND accrual_ratio > b.accrual_ratio_hi THEN b.accrual_ratio_hi ELSE accrual_ratio END AS accrual_ratio
    FROM ratios r, b
), with_sector AS (
    SELECT c.*, s.sector FROM clipped c LEFT JOIN ticker_sectors s ON c.ticker = s.ticker
), medians AS (
    SELECT median(roa) AS roa_m, median(roe) AS roe_m, median(operating_margin) AS operating_margin_m, median(debt_to_equity) AS debt_to_equity_m, median(debt_to_assets) AS debt_to_assets_m, median(current_ratio) AS current_ratio_m, median(accrual_ratio) AS accrual_ratio_m
    FROM with_sector
)
SELECT t.ticker, t.report_date, t.sector,
       coalesce(t.roa, CASE WHEN t.sector IS NOT NULL THEN median(t.roa) OVER (PARTITION BY t.sector) END, m.roa_m) AS roa,
       coalesce(t.roe, CASE WHEN t.sector IS NOT NULL THEN median(t.roe) OVER (PARTITION BY t.sector) END, m.roe_m) AS roe,
       coalesce(t.operating_margin, CASE WHEN t.sector IS NOT NULL THEN median(t.operating_margin) OVER (PARTITION BY t.sector) END, m.operating_margin_m) AS operating_margin,
       coalesce(t.debt_to_equity, CASE WHEN t.sector IS NOT NULL THEN median(t.debt_to_equity) OVER (PARTITION BY t.sector) END, m.debt_to_equity_m) AS debt_to_equity,
       coalesce(t.debt_to_assets, CASE WHEN t.sector IS NOT NULL THEN median(t.debt_to_assets) OVER (PARTITION BY t.sector) END, m.debt_to_assets_m) AS debt_to_assets,
       coalesce(t.current_ratio, CASE WHEN t.sector IS NOT NULL THEN median(t.current_ratio) OVER (PARTITION BY t.sector) END, m.current_ratio_m) AS current_ratio,
       coalesce(t.accrual_ratio, CASE WHEN t.sector IS NOT NULL THEN median(t.accrual_ratio) OVER (PARTITION BY t.sector) END, m.accrual_ratio_m) AS accrual_ratio
FROM with_sector t, medians m
