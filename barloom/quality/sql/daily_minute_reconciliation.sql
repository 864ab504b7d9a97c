-- Each session's minute bars beside that day's daily bar.
WITH priced AS (
    SELECT DISTINCT *, timezone('America/New_York', ts)::DATE AS day
    FROM bars WHERE asset_type IN ('stock', 'etf', 'index') AND close > 0
), daily AS (
    SELECT asset_type, adjustment, ticker, day, close AS daily_close, volume AS daily_volume
    FROM priced WHERE timeframe = '1day'
    QUALIFY row_number() OVER (
        PARTITION BY asset_type, adjustment, ticker, day
        ORDER BY ts DESC, close DESC, volume DESC NULLS LAST
    ) = 1
), sessions AS (
    SELECT asset_type, adjustment, ticker, day,
           last(close ORDER BY ts, close) AS minute_close, sum(volume)::BIGINT AS minute_volume
    FROM priced SEMI JOIN daily USING (asset_type, adjustment, ticker)
    WHERE timeframe = '1min'
      AND strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59'
    GROUP BY ALL
)
SELECT asset_type, adjustment, ticker, day, minute_close, daily_close, minute_volume, daily_volume,
       CASE WHEN daily_close IS NULL THEN 'no_daily_bar'
            WHEN abs(minute_close - daily_close) > 0.005 * daily_close THEN 'close_differs'
            ELSE 'agrees' END AS status
FROM sessions LEFT JOIN daily USING (asset_type, adjustment, ticker, day)
