-- Intraday closes more than 10% from the median of up to ten neighbours.
WITH closes AS (
    SELECT asset_type, adjustment, timeframe, ticker, ts, max(close) AS close
    FROM bars WHERE close > 0 GROUP BY ALL
)
SELECT *, median(close) OVER around AS neighbour_median,
       close / median(close) OVER around - 1 AS deviation
FROM closes WHERE timeframe <> '1day'
WINDOW around AS (
    PARTITION BY asset_type, adjustment, timeframe, ticker, timezone('America/New_York', ts)::DATE
    ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(close) OVER around >= 4 AND abs(deviation) > 0.1
