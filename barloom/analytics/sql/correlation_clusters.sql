-- Everything each ticker can reach through correlations of at least 0.6.
WITH RECURSIVE closes AS (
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
), reached AS (
    SELECT year(day)::INT AS year, ticker, ticker AS member
    FROM returns GROUP BY ALL HAVING count(*) >= 60
    UNION
    SELECT r.year, r.ticker, p.peer
    FROM reached r JOIN pairs p ON p.year = r.year AND p.ticker = r.member AND correlation >= 0.6
)
SELECT year, ticker, min(member) AS cluster, count(*) AS cluster_size FROM reached GROUP BY ALL
