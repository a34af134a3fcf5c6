-- Sample standard deviation of the daily return over the current and 125 earlier rows,
-- null under 20 non-null returns.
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
    SELECT ticker, trade_date AS date, close FROM ranked WHERE rn = 1 AND usable
), ret AS (
    SELECT ticker, date,
           CASE WHEN lag(close) OVER w IS NULL THEN NULL
                WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1
                WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS r
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date,
       CASE WHEN count(r) OVER v >= 20 THEN stddev_samp(r) OVER v END AS vol
FROM ret WINDOW v AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)
