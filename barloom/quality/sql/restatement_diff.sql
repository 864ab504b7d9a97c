-- The sets of bars at each instant, in a batch and in the store.
WITH held AS (
    SELECT asset_type, adjustment, timeframe, ticker, ts,
           list_sort(list(DISTINCT (open, high, low, close, volume, open_interest))) AS held_set
    FROM bars GROUP BY ALL
), arriving AS (
    SELECT batch_id, asset_type, adjustment, timeframe, ticker, ts,
           list_sort(list(DISTINCT (open, high, low, close, volume, open_interest))) AS new_set
    FROM arriving_bars SEMI JOIN held USING (asset_type, adjustment, timeframe, ticker) GROUP BY ALL
), compared AS (
    SELECT * FROM (SELECT DISTINCT batch_id, asset_type, adjustment, timeframe, ticker FROM arriving)
    JOIN held USING (asset_type, adjustment, timeframe, ticker)
)
SELECT batch_id, asset_type, adjustment, timeframe, ticker,
       count(*) FILTER (held_set IS NULL) AS added, count(*) FILTER (new_set IS NULL) AS dropped,
       count(*) FILTER (held_set = new_set) AS unchanged,
       count(*) FILTER (held_set <> new_set) AS changed,
       min(ts) FILTER (held_set <> new_set) AS first_changed_ts,
       max(ts) FILTER (held_set <> new_set) AS last_changed_ts
FROM compared FULL JOIN arriving USING (batch_id, asset_type, adjustment, timeframe, ticker, ts)
GROUP BY ALL
