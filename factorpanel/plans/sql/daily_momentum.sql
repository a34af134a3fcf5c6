-- close / close n rows earlier - 1 per ticker, n = 1, 63, 126, 252; signed infinity
-- for a nonzero close over a zero one.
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
), lagged AS (
    SELECT ticker, date, close,
           lag(close, 1) OVER w AS c1, lag(close, 63) OVER w AS c63,
           lag(close, 126) OVER w AS c126, lag(close, 252) OVER w AS c252
    FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date,
       CASE WHEN c1 IS NULL THEN NULL WHEN c1 <> 0 THEN close / c1 - 1
            WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS "return",
       CASE WHEN c63 IS NULL THEN NULL WHEN c63 <> 0 THEN close / c63 - 1
            WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS mom_3m,
       CASE WHEN c126 IS NULL THEN NULL WHEN c126 <> 0 THEN close / c126 - 1
            WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS mom_6m,
       CASE WHEN c252 IS NULL THEN NULL WHEN c252 <> 0 THEN close / c252 - 1
            WHEN close <> 0 THEN sign(close) * 'inf'::DOUBLE END AS mom_12m
FROM lagged
