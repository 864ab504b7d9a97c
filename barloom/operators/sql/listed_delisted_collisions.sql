-- The instants that a stock ticker shares with its -DELISTED namesake.
WITH series AS (
    SELECT adjustment, timeframe, ticker, min(ts) AS first_ts, max(ts) AS last_ts,
           list(DISTINCT ts) AS instants
    FROM bars WHERE asset_type = 'stock' GROUP BY ALL
), pairs AS (
    SELECT adjustment, timeframe, l.ticker AS symbol,
           l.first_ts <= d.last_ts AND d.first_ts <= l.last_ts AS spans_overlap,
           list_intersect(l.instants, d.instants) AS shared
    FROM series l JOIN series d USING (adjustment, timeframe)
    WHERE d.ticker = l.ticker || '-DELISTED'
)
SELECT * EXCLUDE (shared), len(shared) AS shared_instants,
       list_min(shared) AS first_shared_ts, list_max(shared) AS last_shared_ts
FROM pairs
