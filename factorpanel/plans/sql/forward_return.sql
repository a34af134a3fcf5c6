-- Close six month-end rows later / close - 1 on the month-end series with empty months.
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
), monthly AS (
    SELECT ticker, last_day(date) AS date,
           arg_max(close, CASE WHEN close IS NOT NULL THEN date END) AS close
    FROM prices GROUP BY ticker, last_day(date)
), spine AS (
    SELECT ticker, CAST(last_day(m) AS DATE) AS date
    FROM (SELECT ticker, unnest(range(date_trunc('month', min(date)),
                                      date_trunc('month', max(date)) + INTERVAL 1 MONTH,
                                      INTERVAL 1 MONTH)) AS m
          FROM prices GROUP BY ticker)
), series AS (
    SELECT s.ticker, s.date, m.close, lead(m.close, 6) OVER (PARTITION BY s.ticker ORDER BY s.date) AS ahead
    FROM spine s LEFT JOIN monthly m ON s.ticker = m.ticker AND s.date = m.date
)
SELECT ticker, date, close,
       CASE WHEN close IS NULL OR ahead IS NULL THEN NULL WHEN close <> 0 THEN ahead / close - 1
            WHEN ahead <> 0 THEN sign(ahead) * 'inf'::DOUBLE END AS fwd_6m_return
FROM series
