-- One span per series.
SELECT asset_type, adjustment, timeframe, ticker,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
FROM bars GROUP BY ALL
