-- By month, the ratio of each adjusted series' closes to the unadjusted ones.
WITH closes AS (
    SELECT asset_type, adjustment, timeframe, ticker, ts, max(close) AS close,
           date_trunc('month', timezone('America/New_York', ts))::DATE AS month
    FROM bars WHERE close > 0 GROUP BY ALL
), factors AS (
    SELECT a.*, a.close / u.close AS factor,
           lag(a.close / u.close) OVER (
               PARTITION BY asset_type, a.adjustment, timeframe, ticker, a.month ORDER BY ts) AS previous
    FROM closes a JOIN closes u USING (asset_type, timeframe, ticker, ts)
    WHERE a.adjustment IN ('adj_split', 'adj_splitdiv') AND u.adjustment = 'UNADJUSTED'
)
SELECT asset_type, adjustment, timeframe, ticker, month, count(*) AS instants,
       min(factor) AS least_factor, max(factor) AS greatest_factor,
       max(abs(factor / previous - 1)) AS largest_step
FROM factors GROUP BY ALL
