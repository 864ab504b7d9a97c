-- Each series' span and last close, once the whole stream has arrived.
SELECT asset_type, adjustment, timeframe, ticker,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows",
       last(close ORDER BY ts, close) FILTER (close IS NOT NULL) AS last_close
FROM bars GROUP BY ALL
