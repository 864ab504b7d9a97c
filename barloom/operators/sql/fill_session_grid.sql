-- The 390 minutes of each traded session, with closes carried forward.
WITH traded AS (
    SELECT asset_type, adjustment, timeframe, ticker, timezone('America/New_York', ts)::DATE AS day,
           to_timestamp(floor(epoch(ts) / 60) * 60) AS slot,
           last(close ORDER BY ts, close) AS close, sum(volume)::BIGINT AS volume
    FROM bars
    WHERE asset_type IN ('stock', 'etf', 'index') AND timeframe = '1min' AND close > 0
      AND strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59'
    GROUP BY ALL
), grid AS (
    SELECT *, timezone('America/New_York', day + to_minutes(clock)) AS slot
    FROM (SELECT DISTINCT asset_type, adjustment, timeframe, ticker, day FROM traded),
         range(570, 960) AS clocks(clock)
)
SELECT asset_type, adjustment, timeframe, ticker, slot AS ts,
       last_value(traded.close IGNORE NULLS) OVER so_far AS close,
       if(traded.close IS NULL, 0, volume) AS volume, traded.close IS NULL AS filled
FROM grid LEFT JOIN traded USING (asset_type, adjustment, timeframe, ticker, day, slot)
WINDOW so_far AS (PARTITION BY asset_type, adjustment, timeframe, ticker, day ORDER BY slot)
