-- Calendar month ends from each ticker's first to last month; close and volume each the
-- value of the month's latest date where that column is non-null.
WITH q AS (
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
)
SELECT s.ticker, s.date, m.close, m.volume
FROM spine s LEFT JOIN monthly m ON s.ticker = m.ticker AND s.date = m.date
