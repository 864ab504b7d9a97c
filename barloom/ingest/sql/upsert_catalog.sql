-- Each series' span from its highest batch, or the held one if no batch has it.
WITH held AS (
    SELECT asset_type, adjustment, timeframe, ticker,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
    FROM bars GROUP BY ALL
), arriving AS (
    SELECT batch_id, asset_type, adjustment, timeframe, ticker,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
    FROM arriving_bars GROUP BY ALL
)
SELECT asset_type, adjustment, timeframe, ticker, first_ts, last_ts, "rows",
       CASE WHEN batch_id IS NULL THEN 'kept'
            WHEN bool_or(batch_id IS NULL) OVER series THEN 'replaced'
            ELSE 'inserted' END AS action
FROM (FROM held UNION ALL BY NAME FROM arriving)
WINDOW series AS (PARTITION BY asset_type, adjustment, timeframe, ticker)
QUALIFY batch_id IS NOT DISTINCT FROM max(batch_id) OVER series
