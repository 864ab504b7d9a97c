-- The held spans of the series that arrive.
SELECT asset_type, adjustment, timeframe, ticker,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
FROM bars SEMI JOIN arriving_bars USING (asset_type, adjustment, timeframe, ticker)
GROUP BY ALL
