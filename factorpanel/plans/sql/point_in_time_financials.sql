-- Per ticker and month end, the latest period end with revenue by the points filed by then;
-- of each field and period end the point filed last counts.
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
), facts AS (
    SELECT ticker, field, pos, TRY_CAST(p."end" AS DATE) AS period_end,
           TRY_CAST(p.filed AS DATE) AS filed, p.val AS val
    FROM points
    WHERE p.form = '10-Q' AND (p.fy IS NULL OR p.fy = 0 OR p.fy >= 2010)
), known AS (
    SELECT s.ticker, s.date, f.field, f.period_end, f.filed, f.val,
           row_number() OVER (PARTITION BY s.ticker, s.date, f.field, f.period_end
                              ORDER BY f.filed DESC, f.pos DESC) AS rn
    FROM spine s JOIN facts f
      ON s.ticker = f.ticker AND f.period_end <= s.date AND f.filed <= s.date
), latest AS (
    SELECT ticker, date, max(period_end) AS report_date FROM known
    WHERE rn = 1 AND field = 'revenue' AND val IS NOT NULL GROUP BY ticker, date
)
SELECT s.ticker, s.date, l.report_date,
       max(k.filed) FILTER (WHERE k.field = 'revenue') AS filed_date,
       max(k.val) FILTER (WHERE k.field = 'revenue') AS revenue,
       max(k.val) FILTER (WHERE k.field = 'gross_profit') AS gross_profit,
       max(k.val) FILTER (WHERE k.field = 'operating_income') AS operating_income,
       max(k.val) FILTER (WHERE k.field = 'net_income') AS net_income,
       max(k.val) FILTER (WHERE k.field = 'total_assets') AS total_assets,
       max(k.val) FILTER (WHERE k.field = 'current_assets') AS current_assets,
       max(k.val) FILTER (WHERE k.field = 'current_liabilities') AS current_liabilities,
       max(k.val) FILTER (WHERE k.field = 'total_equity') AS total_equity,
       max(k.val) FILTER (WHERE k.field = 'total_debt') AS total_debt,
       max(k.val) FILTER (WHERE k.field = 'operating_cashflow') AS operating_cashflow,
       max(k.val) FILTER (WHERE k.field = 'shares_outstanding') AS shares_outstanding
FROM spine s
LEFT JOIN latest l ON s.ticker = l.ticker AND s.date = l.date
LEFT JOIN known k ON l.ticker = k.ticker AND l.date = k.date AND l.report_date = k.period_end AND k.rn = 1
GROUP BY s.ticker, s.date, l.report_date
