-- One padded CIK per directory ticker: the entry with the largest entry_no wins.
SELECT ticker, lpad(CAST(arg_max(cik, entry_no) AS VARCHAR), 10, '0') AS cik
FROM issuers
GROUP BY ticker
