-- Returns between consecutive closes, with the splits and dividends between them.
WITH closes AS (
    SELECT asset_type, ticker, timezone('America/New_York', ts)::DATE AS day,
           last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED' AND timeframe = '1day'
      AND close > 0
    GROUP BY ALL
), steps AS (
    SELECT *, lag(day) OVER by_day AS previous_day, lag(close) OVER by_day AS previous_close
    FROM closes
    WINDOW by_day AS (PARTITION BY asset_type, ticker ORDER BY day)
), totals AS (
    SELECT *,
           (SELECT product(ratio) FROM splits e WHERE e.asset_type = s.asset_type
            AND e.ticker = s.ticker AND ratio > 0 AND date > previous_day AND date <= day) AS shares,
           (SELECT sum(amount) FROM dividends e WHERE e.asset_type = s.asset_type
            AND e.ticker = s.ticker AND amount > 0 AND date > previous_day AND date <= day) AS cash
    FROM steps s WHERE previous_day IS NOT NULL
)
SELECT asset_type, ticker, day, previous_day, close,
       close * coalesce(shares, 1) / previous_close - 1 AS price_return,
       (close * coalesce(shares, 1) + coalesce(cash, 0)) / previous_close - 1 AS total_return
FROM totals
