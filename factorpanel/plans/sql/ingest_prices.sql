-- Latest delivery per (ticker, trade_date); at equal loaded_at a usable close, then the
-- larger close, wins; pairs whose winner has no usable close drop.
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
)
SELECT ticker, trade_date AS date, close, volume FROM ranked WHERE rn = 1 AND usable
