-- Points feeding each field: first present us-gaap tag, USD if non-empty, else shares if
-- non-empty, else the lowest unit_pos; 10-Q points with an end and fy null, 0 or >= 2010.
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
)
SELECT ticker, field, tag, unit, CAST(pos AS INTEGER) AS pos, p."end" AS "end", p.val AS val,
       CAST(p.fy AS INTEGER) AS fy, p.form AS form
FROM points
WHERE p.form = '10-Q' AND p."end" IS NOT NULL AND p."end" <> ''
  AND (p.fy IS NULL OR p.fy = 0 OR p.fy >= 2010)
