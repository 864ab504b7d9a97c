-- Vendor bars and minute bars, each rolled up into the buckets of every vendor series.
WITH once AS (SELECT DISTINCT * FROM timeframe_bars), checked AS (
    SELECT DISTINCT asset_type, adjustment, timeframe, ticker, width FROM once
    JOIN (VALUES ('5min', 300), ('30min', 1800), ('1hour', 3600)) AS t(timeframe, width) USING (timeframe)
), buckets AS (
    SELECT asset_type, adjustment, c.timeframe, ticker, b.timeframe = '1min' AS from_minutes,
           to_timestamp(floor(epoch(b.ts) / width) * width) AS ts, count(*) AS bars,
           first(open ORDER BY b.ts, open) FILTER (open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low,
           last(close ORDER BY b.ts, close) FILTER (close IS NOT NULL) AS close,
           sum(volume)::BIGINT AS volume,
           last(open_interest ORDER BY b.ts, open_interest) FILTER (open_interest IS NOT NULL) AS interest
    FROM once b JOIN checked c USING (asset_type, adjustment, ticker)
    WHERE b.timeframe IN ('1min', c.timeframe) GROUP BY ALL
)
SELECT asset_type, adjustment, timeframe, ticker, ts,
       coalesce(v.bars, 0) AS vendor_bars, coalesce(m.bars, 0) AS minute_bars,
       v.close AS vendor_close, m.close AS minute_close,
       v.volume AS vendor_volume, m.volume AS minute_volume,
       CASE WHEN v.bars IS NULL THEN 'no_vendor_bar'
            WHEN m.bars IS NULL THEN 'no_minute_bars'
            WHEN [v.open, v.high, v.low, v.close] IS DISTINCT FROM [m.open, m.high, m.low, m.close]
            THEN 'price_differs'
            WHEN [v.volume, v.interest] IS DISTINCT FROM [m.volume, m.interest] THEN 'volume_differs'
            ELSE 'agrees' END AS status
FROM (FROM buckets WHERE NOT from_minutes) v
FULL JOIN (FROM buckets WHERE from_minutes) m USING (asset_type, adjustment, timeframe, ticker, ts)
