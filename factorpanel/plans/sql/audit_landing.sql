-- Rows of each landed table that fail a check, counted with their repetitions.
WITH universe AS (
    SELECT DISTINCT replace(m.symbol, '.', '-') AS ticker
    FROM index_members m JOIN issuers i ON i.ticker = replace(m.symbol, '.', '-')
), spellings AS (
    SELECT sector, row_number() OVER (PARTITION BY name ORDER BY n DESC, sector) AS place
    FROM (SELECT lower(trim(sector, E' \t\r\n')) AS name, sector, count(*) AS n
          FROM ticker_sectors WHERE trim(sector, E' \t\r\n') != '' GROUP BY ALL)
), checks AS (
    SELECT 'index_members' AS table_name, 'no_company' AS check_name,
           coalesce(replace(symbol, '.', '-') NOT IN (SELECT ticker FROM universe), true) AS bad FROM index_members
    UNION ALL SELECT 'ticker_sectors', 'no_sector', coalesce(trim(sector, E' \t\r\n'), '') = '' FROM ticker_sectors
    UNION ALL SELECT 'ticker_sectors', 'odd_spelling', sector IN (SELECT sector FROM spellings WHERE place > 1) FROM ticker_sectors
    UNION ALL SELECT 'daily_quotes', 'no_company', coalesce(ticker NOT IN (SELECT ticker FROM universe), true) FROM daily_quotes
    UNION ALL SELECT 'daily_quotes', 'bad_close', coalesce(NOT isfinite(close) OR close <= 0, true) FROM daily_quotes
    UNION ALL SELECT 'filings', 'bad_date', coalesce(NOT regexp_full_match(filing_date, '\d{4}-\d{2}-\d{2}')
        OR try_cast(filing_date AS DATE) IS NULL, true) FROM filings
    UNION ALL SELECT 'filings', 'odd_form', form != '8-K' AND upper(trim(form, E' \t\r\n')) = '8-K' FROM filings
    UNION ALL SELECT 'filing_documents', 'empty', coalesce(trim(html, E' \t\r\n'), '') = '' FROM filing_documents
    UNION ALL SELECT 'text_cache', 'no_filing', NOT EXISTS (
        SELECT 1 FROM filings f WHERE f.accession = trim(t.accession, E' \t\r\n')) FROM text_cache t
)
SELECT table_name, check_name, count(*) AS rows_total, count(*) FILTER (WHERE bad) AS rows_bad
FROM checks GROUP BY ALL
