-- The doubtful splits and dividends of each ticker.
WITH events AS (
    SELECT 'splits' AS side_table, asset_type, ticker, date, ratio AS value FROM splits
    UNION ALL
    SELECT 'dividends', asset_type, ticker, date, amount FROM dividends
), last_days AS (
    SELECT asset_type, ticker, timezone('America/New_York', max(ts))::DATE AS last_day
    FROM bars GROUP BY ALL
), marked AS (
    SELECT *, count(DISTINCT [value]) OVER (PARTITION BY side_table, asset_type, ticker, date) > 1
                  AS clashes
    FROM events LEFT JOIN last_days USING (asset_type, ticker)
)
SELECT side_table, asset_type, ticker, count(*) AS rows,
       count(*) FILTER (date IS NULL OR value IS NULL OR value <= 0) AS unusable,
       count(*) - count(DISTINCT (date, value)) AS repeated_rows,
       count(DISTINCT date) FILTER (clashes) AS clashing_dates,
       CASE WHEN count(last_day) > 0 THEN count(*) FILTER (date > last_day) END AS beyond_bars
FROM marked GROUP BY side_table, asset_type, ticker
