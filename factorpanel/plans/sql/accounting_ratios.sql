-- The seven accounting ratios; x/0 is a signed infinity, 0/0 and null operands null.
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
)
SELECT ticker, report_date,
       CASE WHEN net_income IS NULL OR total_assets IS NULL THEN NULL WHEN total_assets <> 0 THEN net_income / total_assets
                WHEN net_income <> 0 THEN sign(net_income) * 'inf'::DOUBLE END AS roa,
       CASE WHEN net_income IS NULL OR total_equity IS NULL THEN NULL WHEN total_equity <> 0 THEN net_income / total_equity
                WHEN net_income <> 0 THEN sign(net_income) * 'inf'::DOUBLE END AS roe,
       CASE WHEN operating_income IS NULL OR revenue IS NULL THEN NULL WHEN revenue <> 0 THEN operating_income / revenue
                WHEN operating_income <> 0 THEN sign(operating_income) * 'inf'::DOUBLE END AS operating_margin,
       CASE WHEN total_debt IS NULL OR total_equity IS NULL THEN NULL WHEN total_equity <> 0 THEN total_debt / total_equity
                WHEN total_debt <> 0 THEN sign(total_debt) * 'inf'::DOUBLE END AS debt_to_equity,
       CASE WHEN total_debt IS NULL OR total_assets IS NULL THEN NULL WHEN total_assets <> 0 THEN total_debt / total_assets
                WHEN total_debt <> 0 THEN sign(total_debt) * 'inf'::DOUBLE END AS debt_to_assets,
       CASE WHEN current_assets IS NULL OR current_liabilities IS NULL THEN NULL WHEN current_liabilities <> 0 THEN current_assets / current_liabilities
                WHEN current_assets <> 0 THEN sign(current_assets) * 'inf'::DOUBLE END AS current_ratio,
       CASE WHEN (net_income - operating_cashflow) IS NULL OR total_assets IS NULL THEN NULL WHEN total_assets <> 0 THEN (net_income - operating_cashflow) / total_assets
                WHEN (net_income - operating_cashflow) <> 0 THEN sign((net_income - operating_cashflow)) * 'inf'::DOUBLE END AS accrual_ratio
FROM financials WHERE revenue IS NOT NULL
