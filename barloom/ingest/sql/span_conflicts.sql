-- Each staged span against the held one.
WITH held AS (
    SELECT asset_type, adjustment, timeframe, ticker,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
    FROM bars GROUP BY ALL
), arriving AS (
    SELECT batch_id, asset_type, adjustment, timeframe, ticker,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
    FROM arriving_bars GROUP BY ALL
), weighed AS (
    SELECT a.*, h.first_ts AS held_first_ts, h.last_ts AS held_last_ts, h."rows" AS held_rows,
           CASE WHEN h.first_ts IS NULL THEN 'new'
                WHEN a.first_ts <> h.first_ts THEN 'conflict_start'
                WHEN a.last_ts < h.last_ts THEN 'conflict_end'
                WHEN a.last_ts = h.last_ts THEN 'same'
                ELSE 'extended' END AS status
    FROM arriving a LEFT JOIN held h USING (asset_type, adjustment, timeframe, ticker)
)
SELECT *, bool_and(status NOT LIKE 'conflict%') OVER (PARTITION BY batch_id) AS batch_accepted
FROM weighed
