-- The 60 newest qualifying 8-K filings of each universe ticker.
WITH directory AS (
    SELECT ticker, arg_max(cik, entry_no) AS cik FROM issuers GROUP BY ticker
), universe AS (
    SELECT d.ticker, d.cik
    FROM (SELECT DISTINCT replace(symbol, '.', '-') AS ticker FROM index_members) s
    JOIN directory d ON s.ticker = d.ticker
), kept AS (
    SELECT DISTINCT accession, cik, filing_date, accepted_at, items, primary_document
    FROM filings
    WHERE form = '8-K' AND TRY_CAST(substr(filing_date, 1, 4) AS INTEGER) >= 2010
), numbered AS (
    SELECT u.ticker, k.cik, coalesce(k.accession, '') AS accession,
           TRY_CAST(k.filing_date AS DATE) AS date, coalesce(k.items, '') AS items,
           coalesce(k.primary_document, '') AS primary_document, k.accepted_at,
           CAST(row_number() OVER (PARTITION BY u.ticker ORDER BY k.accepted_at DESC,
                                   k.accession DESC) AS INTEGER) AS pos
    FROM kept k JOIN universe u ON k.cik = u.cik
)
SELECT * FROM numbered WHERE pos <= 60
