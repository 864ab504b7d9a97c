-- Running sums over the distinct bars of each session.
WITH traded AS (
    SELECT DISTINCT * FROM bars
    WHERE asset_type IN ('stock', 'etf') AND timeframe = '1min'
      AND high > 0 AND low > 0 AND close > 0 AND volume > 0
      AND strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59'
)
SELECT DISTINCT ON (asset_type, adjustment, timeframe, ticker, ts)
       asset_type, adjustment, timeframe, ticker, ts,
       (sum(volume) OVER so_far)::BIGINT AS cumulative_volume,
       sum((high + low + close) / 3 * volume) OVER so_far / sum(volume) OVER so_far AS vwap
FROM traded
WINDOW so_far AS (
    PARTITION BY asset_type, adjustment, ticker, timezone('America/New_York', ts)::DATE ORDER BY ts
)
