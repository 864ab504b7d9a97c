-- Restated series with an event after their last bar.
WITH series AS (
    SELECT asset_type, adjustment, timeframe, ticker,
           max(timezone('America/New_York', ts)::DATE) AS last_day
    FROM bars GROUP BY ALL
), affected AS (
    SELECT series.*, date FROM series JOIN splits USING (asset_type, ticker)
    WHERE adjustment IN ('adj_split', 'adj_splitdiv') AND ratio > 0
    UNION
    SELECT series.*, date FROM series JOIN dividends USING (asset_type, ticker)
    WHERE adjustment = 'adj_splitdiv' AND amount > 0
    UNION
    SELECT series.*, date FROM series JOIN contract_dates ON root = ticker
    WHERE adjustment IN ('contin_adj_ratio', 'contin_adj_absolute') AND contract IS NOT NULL
)
SELECT * EXCLUDE (date), min(date) AS first_event, count(*) AS event_days
FROM affected WHERE date > last_day GROUP BY ALL
