-- Each half hour's volume and its mean share of a day.
WITH traded AS (
    SELECT DISTINCT *, timezone('America/New_York', ts) AS wall, wall::DATE AS day
    FROM bars WHERE timeframe = '1min' AND volume > 0
), shares AS (
    SELECT *, volume / sum(volume) OVER (PARTITION BY asset_type, adjustment, ticker, day) AS part,
           count(DISTINCT day) OVER (PARTITION BY asset_type, adjustment, ticker) AS series_days
    FROM traded
)
SELECT asset_type, adjustment, timeframe, ticker, (hour(wall) * 2 + minute(wall) // 30)::INT AS slot,
       sum(volume)::BIGINT AS volume, count(DISTINCT day) AS days,
       sum(part) / max(series_days) AS mean_share
FROM shares GROUP BY ALL
