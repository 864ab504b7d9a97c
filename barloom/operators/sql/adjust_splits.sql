-- Unadjusted equity bars on the basis after all later splits.
WITH equities AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day
    FROM bars WHERE asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED'
), factored AS (
    SELECT *, coalesce((
        SELECT product(ratio ORDER BY date DESC) FROM splits s
        WHERE s.asset_type = b.asset_type AND s.ticker = b.ticker AND ratio > 0 AND date > b.day
    ), 1) AS shares
    FROM equities b
)
SELECT ts, open / shares AS open, high / shares AS high, low / shares AS low,
       close / shares AS close, round(volume * shares)::BIGINT AS volume, open_interest,
       asset_type, 'adj_split' AS adjustment, timeframe, ticker
FROM factored
