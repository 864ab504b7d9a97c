-- The trading days between each pair of consecutive days that a series has.
WITH days AS (
    SELECT DISTINCT asset_type, adjustment, timeframe, ticker, timezone('America/New_York', ts)::DATE AS day
    FROM bars WHERE timeframe = '1day'
), steps AS (
    SELECT *, lead(day) OVER (PARTITION BY asset_type, adjustment, ticker ORDER BY day) AS next_day
    FROM days
)
SELECT asset_type, adjustment, timeframe, ticker, min(missed) AS gap_start, max(missed) AS gap_end,
       count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT asset_type, day AS missed FROM days) USING (asset_type)
WHERE missed > day AND missed < next_day
GROUP BY asset_type, adjustment, timeframe, ticker, day
