-- Each series' deepest fall below its running peak.
WITH closes AS (
    SELECT asset_type, adjustment, timeframe, ticker, ts, max(close) AS close
    FROM bars WHERE close > 0 GROUP BY ALL
), peaks AS (
    SELECT *, max(close) OVER (PARTITION BY asset_type, adjustment, timeframe, ticker ORDER BY ts) AS peak
    FROM closes
), troughs AS (
    SELECT asset_type, adjustment, timeframe, ticker, 1 - close / peak AS max_drawdown, peak,
           ts AS trough
    FROM peaks
    QUALIFY row_number() OVER (
        PARTITION BY asset_type, adjustment, timeframe, ticker ORDER BY max_drawdown DESC, ts
    ) = 1
)
SELECT asset_type, adjustment, timeframe, ticker, max_drawdown,
       min(ts) FILTER (max_drawdown > 0 AND close = peak) AS peak_ts,
       min(trough) FILTER (max_drawdown > 0) AS trough_ts,
       min(ts) FILTER (max_drawdown > 0 AND close >= peak AND ts > trough) AS recovered_ts
FROM troughs JOIN closes USING (asset_type, adjustment, timeframe, ticker)
GROUP BY ALL
