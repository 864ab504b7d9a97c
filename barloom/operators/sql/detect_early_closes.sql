-- Each day's close: the likeliest quarter hour after which the market falls quiet, or else 16:00.
WITH minutes AS (
    SELECT asset_type, ticker, wall::DATE AS day, hour(wall) * 60 + minute(wall) - 570 AS minute,
           max(volume) AS volume
    FROM (SELECT *, timezone('America/New_York', ts) AS wall FROM bars)
    WHERE asset_type IN ('stock', 'etf') AND timeframe = '1min' AND volume > 0
      AND minute BETWEEN 0 AND 389
    GROUP BY ALL
), weighed AS (
    SELECT *, least(volume / avg(volume) OVER (PARTITION BY asset_type, ticker, day), 1) AS weight
    FROM minutes
), cuts AS (
    SELECT day, cut, count(DISTINCT (asset_type, ticker)) AS tickers, sum(weight) AS total,
           sum(if(minute < cut, weight, 0)) AS busy, sum(if(minute < cut, 0, weight)) AS quiet
    FROM weighed, range(15, 390, 15) AS quarters(cut) GROUP BY ALL
), expected AS (
    SELECT *, 0.75 * sum(busy) OVER alike / sum(total) OVER alike + 0.25 * cut / 390 AS share
    FROM cuts WINDOW alike AS (PARTITION BY cut)
), changes AS (
    SELECT day, cut, quiet * share / (busy * (1 - share)) AS rate_after,
           busy * ln(busy / total / share)
               + if(quiet > 0, quiet * ln(quiet / total / (1 - share)), 0) AS evidence
    FROM expected WHERE busy > 0 AND tickers >= 3
), closes AS (
    FROM changes WHERE rate_after <= 0.2
    QUALIFY evidence >= 30 AND row_number() OVER (PARTITION BY day ORDER BY evidence DESC) = 1
)
SELECT day, timezone('America/New_York', day + TIME '09:30') AS open_ts,
       open_ts + to_minutes(coalesce(cut, 390)) AS close_ts, cut IS NOT NULL AS early_close,
       tickers, rate_after, evidence
FROM (SELECT DISTINCT day, tickers FROM cuts) LEFT JOIN closes USING (day)
