-- Unadjusted equity bars on the basis after all later splits and dividends.
WITH equities AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day
    FROM bars WHERE asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED'
), paid AS (
    SELECT asset_type, ticker, timeframe, date, amount, last(close ORDER BY ts, close) AS basis
    FROM (SELECT asset_type, ticker, date, sum(amount) AS amount FROM dividends GROUP BY ALL)
    JOIN equities USING (asset_type, ticker)
    WHERE day < date AND close IS NOT NULL
    GROUP BY ALL
), factored AS (
    SELECT *, coalesce((
        SELECT product(ratio ORDER BY date DESC) FROM splits s
        WHERE s.asset_type = b.asset_type AND s.ticker = b.ticker AND ratio > 0 AND date > b.day
    ), 1) AS shares, coalesce((
        SELECT product(1 - amount / basis) FROM paid p
        WHERE p.asset_type = b.asset_type AND p.ticker = b.ticker AND p.timeframe = b.timeframe
          AND date > b.day AND amount > 0 AND amount < basis
    ), 1) AS discount
    FROM equities b
)
SELECT ts, open * discount / shares AS open, high * discount / shares AS high,
       low * discount / shares AS low, close * discount / shares AS close,
       round(volume * shares)::BIGINT AS volume, open_interest,
       asset_type, 'adj_splitdiv' AS adjustment, timeframe, ticker
FROM factored
