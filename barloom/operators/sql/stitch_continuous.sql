-- Each day's bars from the contract in force.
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
)
SELECT ts, open, high, low, close, volume, open_interest,
       asset_type, 'contin_UNadj' AS adjustment, timeframe, root AS ticker, contract
FROM stitched
