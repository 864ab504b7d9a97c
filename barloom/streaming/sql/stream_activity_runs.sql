-- Runs of minute bars with no pause of more than 30 minutes.
WITH paused AS (
    SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER series > 1800000000, false) AS breaks
    FROM bars WHERE timeframe = '1min'
    WINDOW series AS (PARTITION BY asset_type, adjustment, timeframe, ticker ORDER BY ts)
), numbered AS (
    SELECT *, sum(breaks::INT) OVER series AS run FROM paused
    WINDOW series AS (PARTITION BY asset_type, adjustment, timeframe, ticker ORDER BY ts)
)
SELECT asset_type, adjustment, timeframe, ticker, min(ts) AS run_start, max(ts) AS run_end,
       count(*) AS "rows", sum(volume)::BIGINT AS volume
FROM numbered GROUP BY asset_type, adjustment, timeframe, ticker, run
