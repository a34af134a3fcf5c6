-- Volatility with nulls filled by the ticker's median volatility.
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
), mom AS (
    SELECT ticker, date, close, volume,
           CASE WHEN lag(close, 1) OVER w IS NULL THEN NULL WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w - 1
                WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS "return",
           CASE WHEN lag(close, 63) OVER w IS NULL THEN NULL WHEN lag(close, 63) OVER w <> 0 THEN close / lag(close, 63) OVER w - 1
                WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS mom_3m,
           CASE WHEN lag(close, 126) OVER w IS NULL THEN NULL WHEN lag(close, 126) OVER w <> 0 THEN close / lag(close, 126) OVER w - 1
                WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS mom_6m,
           CASE WHEN lag(close, 252) OVER w IS NULL THEN NULL WHEN lag(close, 252) OVER w <> 0 THEN close / lag(close, 252) OVER w - 1
                WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS mom_12m
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
), vol AS (
    SELECT *, CASE WHEN count("return") OVER v >= 20 THEN stddev_samp("return") OVER v END AS vol_raw
    FROM mom WINDOW v AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)

)
SELECT ticker, date, coalesce(vol_raw, median(vol_raw) OVER (PARTITION BY ticker)) AS vol_6m
FROM vol
