-- Stitched bars, shifted by the price gap of every later roll.
WITH rolls AS (
    SELECT root, date, max(contract) AS contract,
           lag(max(contract)) OVER by_date AS outgoing, lead(date) OVER by_date AS next_date
    FROM contract_dates WHERE date IS NOT NULL AND contract IS NOT NULL
    GROUP BY root, date
    WINDOW by_date AS (PARTITION BY root ORDER BY date)
), contracts AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day
    FROM bars WHERE asset_type = 'futures' AND adjustment = 'UNADJUSTED'
), stitched AS (
    SELECT c.*, root, contract
    FROM contracts c
    JOIN rolls ON ticker = contract AND day >= date AND day < coalesce(next_date, 'infinity')
), steps AS (
    SELECT root, date, n.timeframe, last(n.close - o.close ORDER BY n.ts, n.close, o.close) AS step
    FROM rolls
    JOIN contracts n ON n.ticker = contract AND n.day < date
    JOIN contracts o ON o.ticker = outgoing AND o.timeframe = n.timeframe AND o.ts = n.ts
    WHERE n.close IS NOT NULL AND o.close IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT *, coalesce((
        SELECT sum(step ORDER BY date DESC) FROM steps s
        WHERE s.root = b.root AND s.timeframe = b.timeframe AND s.date > b.day
    ), 0) AS total
    FROM stitched b
)
SELECT ts, open + total AS open, high + total AS high, low + total AS low, close + total AS close,
       volume, open_interest, asset_type, 'contin_adj_absolute' AS adjustment, timeframe,
       root AS ticker, contract
FROM totals
