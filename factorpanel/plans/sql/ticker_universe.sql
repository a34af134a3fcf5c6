-- Index symbols with '.' rewritten to '-', kept when the directory has the ticker.
WITH directory AS (
    SELECT ticker, lpad(CAST(arg_max(cik, entry_no) AS VARCHAR), 10, '0') AS cik
    FROM issuers GROUP BY ticker
), symbols AS (
    SELECT DISTINCT replace(symbol, '.', '-') AS ticker FROM index_members
)
SELECT d.ticker, d.cik FROM symbols s JOIN directory d ON s.ticker = d.ticker
