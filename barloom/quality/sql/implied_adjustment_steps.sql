-- Jumps in the ratio of adjusted to unadjusted closes.
WITH factors AS (
    SELECT asset_type, ticker, timezone('America/New_York', ts)::DATE AS day,
           last(close ORDER BY ts, close) FILTER (adjustment = 'adj_splitdiv')
               / last(close ORDER BY ts, close) FILTER (adjustment = 'UNADJUSTED') AS factor
    FROM bars WHERE asset_type IN ('stock', 'etf') AND timeframe = '1day' AND close > 0
    GROUP BY ALL
), steps AS (
    SELECT asset_type, ticker, day, lag(day) OVER by_day AS previous_day,
           factor / lag(factor) OVER by_day AS step
    FROM factors WHERE factor IS NOT NULL
    WINDOW by_day AS (PARTITION BY asset_type, ticker ORDER BY day)
)
SELECT *,
       EXISTS (FROM splits e WHERE e.asset_type = s.asset_type AND e.ticker = s.ticker
               AND date > previous_day AND date <= day) AS has_split,
       EXISTS (FROM dividends e WHERE e.asset_type = s.asset_type AND e.ticker = s.ticker
               AND date > previous_day AND date <= day) AS has_dividend
FROM steps s WHERE abs(step - 1) > 0.01
