-- One bar per New York day of each minute series.
SELECT timezone('America/New_York', date_trunc('day', timezone('America/New_York', bars.ts))) AS ts,
       first(open ORDER BY bars.ts, open) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY bars.ts, close) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume,
       last(open_interest ORDER BY bars.ts, open_interest) FILTER (open_interest IS NOT NULL)
           AS open_interest,
       asset_type, adjustment, '1day' AS timeframe, ticker
FROM bars WHERE bars.timeframe = '1min' GROUP BY ALL
