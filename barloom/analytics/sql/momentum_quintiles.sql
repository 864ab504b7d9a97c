-- Monthly quintiles by the return of the three months before.
WITH closes AS (
    SELECT ticker, date_trunc('month', timezone('America/New_York', ts))::DATE AS month,
           last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type = 'stock' AND adjustment = 'adj_splitdiv' AND timeframe = '1day' AND close > 0
    GROUP BY ALL
), entrants AS (
    SELECT m.month, m1.close / m4.close - 1 AS signal, m.close / m1.close - 1 AS outcome,
           row_number() OVER (PARTITION BY m.month ORDER BY signal, m.ticker) AS place,
           count(*) OVER (PARTITION BY m.month) AS n
    FROM closes m
    JOIN closes m1 ON m1.ticker = m.ticker AND m1.month = m.month - INTERVAL 1 MONTH
    JOIN closes m4 ON m4.ticker = m.ticker AND m4.month = m.month - INTERVAL 4 MONTH
)
SELECT month, (1 + 5 * (place - 1) // n)::INT AS quintile, count(*) AS stocks,
       avg(signal) AS mean_signal, avg(outcome) AS mean_outcome
FROM entrants WHERE n >= 5 GROUP BY ALL
