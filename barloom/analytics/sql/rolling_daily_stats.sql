-- Moving statistics over the last 20 and 252 daily closes.
WITH closes AS (
    SELECT asset_type, adjustment, ticker, timezone('America/New_York', ts)::DATE AS day,
           last(close ORDER BY ts, close) AS close
    FROM bars WHERE timeframe = '1day' AND close > 0 GROUP BY ALL
)
SELECT *,
       if(count(*) OVER series >= 20, avg(close) OVER (series ROWS 19 PRECEDING), NULL) AS mean_20,
       if(count(*) OVER series >= 20, stddev(close) OVER (series ROWS 19 PRECEDING), NULL) AS std_20,
       max(close) OVER (series ROWS 251 PRECEDING) AS high_252,
       min(close) OVER (series ROWS 251 PRECEDING) AS low_252
FROM closes
WINDOW series AS (PARTITION BY asset_type, adjustment, ticker ORDER BY day)
