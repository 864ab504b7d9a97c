-- Each day's five largest moves in either direction.
WITH closes AS (
    SELECT ticker, timezone('America/New_York', ts)::DATE AS day, last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type = 'stock' AND adjustment = 'adj_splitdiv' AND timeframe = '1day' AND close > 0
    GROUP BY ALL
), returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS daily_return
    FROM closes
    QUALIFY daily_return IS NOT NULL
)
SELECT day, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY day, side ORDER BY abs(daily_return) DESC, ticker))::INT AS rank,
       ticker, close, daily_return
FROM returns WHERE daily_return <> 0
QUALIFY rank <= 5
