-- Daily return and momenta by trading rows, 126-row volatility (20 returns at least), fills
-- (0 for returns, the ticker median for volatility), per-ticker 1%/99% clipping, log volatility.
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
), filled AS (
    SELECT ticker, date, close, volume,
           coalesce("return", 0) AS r, coalesce(mom_3m, 0) AS m3, coalesce(mom_6m, 0) AS m6,
           coalesce(mom_12m, 0) AS m12,
           coalesce(vol_raw, median(vol_raw) OVER (PARTITION BY ticker)) AS v
    FROM vol
), bounds AS (
    SELECT *,
           quantile_cont(r, 0.01) OVER t AS r_lo, quantile_cont(r, 0.99) OVER t AS r_hi,
           quantile_cont(m3, 0.01) OVER t AS m3_lo, quantile_cont(m3, 0.99) OVER t AS m3_hi,
           quantile_cont(m6, 0.01) OVER t AS m6_lo, quantile_cont(m6, 0.99) OVER t AS m6_hi,
           quantile_cont(m12, 0.01) OVER t AS m12_lo, quantile_cont(m12, 0.99) OVER t AS m12_hi,
           quantile_cont(v, 0.01) OVER t AS v_lo, quantile_cont(v, 0.99) OVER t AS v_hi
    FROM filled WINDOW t AS (PARTITION BY ticker)
), price_factors AS (
    SELECT ticker, date, close, volume,
           CASE WHEN r IS NULL THEN NULL ELSE least(greatest(r, coalesce(r_lo, r)), coalesce(r_hi, r)) END AS "return",
           CASE WHEN m3 IS NULL THEN NULL ELSE least(greatest(m3, coalesce(m3_lo, m3)), coalesce(m3_hi, m3)) END AS mom_3m,
           CASE WHEN m6 IS NULL THEN NULL ELSE least(greatest(m6, coalesce(m6_lo, m6)), coalesce(m6_hi, m6)) END AS mom_6m,
           CASE WHEN m12 IS NULL THEN NULL ELSE least(greatest(m12, coalesce(m12_lo, m12)), coalesce(m12_hi, m12)) END AS mom_12m,
           CASE WHEN v IS NULL THEN NULL ELSE ln(greatest(CASE WHEN v IS NULL THEN NULL ELSE least(greatest(v, coalesce(v_lo, v)), coalesce(v_hi, v)) END, 1e-8)) END AS vol_6m
    FROM bounds
)
SELECT * FROM price_factors
