-- The five best peers of each ticker, from the table of all pairs.
WITH closes AS (
    SELECT ticker, timezone('America/New_York', ts)::DATE AS day, last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type = 'stock' AND adjustment = 'adj_splitdiv' AND timeframe = '1day' AND close > 0
    GROUP BY ALL
), returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS daily_return
    FROM closes
    QUALIFY daily_return IS NOT NULL
), pairs AS (
    SELECT year(a.day)::INT AS year, a.ticker, b.ticker AS peer,
           corr(a.daily_return, b.daily_return) AS correlation, count(*) AS days
    FROM returns a JOIN returns b ON a.day = b.day AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 60
       AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT year, ticker, (row_number() OVER best_first)::INT AS rank, peer, correlation, days
FROM pairs
WINDOW best_first AS (PARTITION BY year, ticker ORDER BY round(correlation, 12) DESC, peer)
QUALIFY rank <= 5
