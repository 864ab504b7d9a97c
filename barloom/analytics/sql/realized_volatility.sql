-- The root of each day's summed squared five-minute log returns.
WITH buckets AS (
    SELECT asset_type, adjustment, timeframe, ticker, timezone('America/New_York', ts)::DATE AS day,
           floor(epoch(ts) / 300) AS bucket, last(close ORDER BY ts, close) AS price
    FROM bars WHERE timeframe = '1min' AND close > 0 GROUP BY ALL
), changes AS (
    SELECT *, ln(price / lag(price) OVER in_day) AS change FROM buckets
    WINDOW in_day AS (PARTITION BY asset_type, adjustment, ticker, day ORDER BY bucket)
)
SELECT asset_type, adjustment, timeframe, ticker, day,
       count(*) AS "returns", sqrt(sum(change * change)) AS volatility
FROM changes WHERE change IS NOT NULL GROUP BY ALL
