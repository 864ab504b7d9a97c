-- Intraday series before, in and after the regular session.
SELECT asset_type, adjustment, timeframe, ticker,
       CASE WHEN timezone('America/New_York', ts)::TIME < '09:30:00' THEN 'pre'
            WHEN timezone('America/New_York', ts)::TIME < '16:00:00' THEN 'regular'
            ELSE 'post' END AS session,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows",
       count(DISTINCT timezone('America/New_York', ts)::DATE) AS days, sum(volume)::BIGINT AS volume
FROM bars WHERE asset_type IN ('stock', 'etf', 'index') AND timeframe <> '1day'
GROUP BY ALL
