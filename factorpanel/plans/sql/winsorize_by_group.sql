-- Return and momenta (nulls as 0) clipped to each ticker's 1% and 99% quantiles.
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

), filled AS (
    SELECT ticker, date, coalesce("return", 0) AS r, coalesce(mom_3m, 0) AS m3,
           coalesce(mom_6m, 0) AS m6, coalesce(mom_12m, 0) AS m12
    FROM mom
)
SELECT ticker, date, least(greatest(r, quantile_cont(r, 0.01) OVER t), quantile_cont(r, 0.99) OVER t) AS "return", least(greatest(m3, quantile_cont(m3, 0.01) OVER t), quantile_cont(m3, 0.99) OVER t) AS mom_3m, least(greatest(m6, quantile_cont(m6, 0.01) OVER t), quantile_cont(m6, 0.99) OVER t) AS mom_6m, least(greatest(m12, quantile_cont(m12, 0.01) OVER t), quantile_cont(m12, 0.99) OVER t) AS mom_12m
FROM filled WINDOW t AS (PARTITION BY ticker)
