-- Three higher timeframes, each straight from the minute bars.
SELECT to_timestamp(floor(epoch(bars.ts) / width) * width) AS ts,
       first(open ORDER BY bars.ts, open) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY bars.ts, close) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume,
       last(open_interest ORDER BY bars.ts, open_interest) FILTER (open_interest IS NOT NULL)
           AS open_interest,
       asset_type, adjustment, target AS timeframe, ticker
FROM bars, (VALUES ('5min', 300), ('30min', 1800), ('1hour', 3600)) AS targets(target, width)
WHERE bars.timeframe = '1min' GROUP BY ALL
