-- Stock minute bars with the busiest index's last level.
WITH indices AS (
    SELECT * FROM bars WHERE asset_type = 'index' AND adjustment = 'UNADJUSTED' AND timeframe = '1min'
), levels AS (
    SELECT ts AS index_ts, max(close) AS index_close FROM indices
    WHERE ticker = (SELECT ticker FROM indices GROUP BY ALL ORDER BY count(*) DESC, ticker LIMIT 1)
      AND close > 0
    GROUP BY ALL
)
SELECT adjustment, ticker, ts, close, index_ts, index_close
FROM bars ASOF LEFT JOIN levels ON ts >= index_ts
WHERE asset_type = 'stock' AND timeframe = '1min'
