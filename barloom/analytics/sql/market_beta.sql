-- Yearly regressions on the equal-weighted market.
WITH closes AS (
    SELECT ticker, timezone('America/New_York', ts)::DATE AS day, last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type = 'stock' AND adjustment = 'adj_splitdiv' AND timeframe = '1day' AND close > 0
    GROUP BY ALL
), returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS daily_return
    FROM closes
    QUALIFY daily_return IS NOT NULL
), paired AS (
    SELECT *, avg(daily_return) OVER (PARTITION BY day) AS market FROM returns
)
SELECT ticker, year(day)::INT AS year, count(*) AS days,
       if(min(market) < max(market), regr_slope(daily_return, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(daily_return, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(daily_return) < max(daily_return),
          corr(daily_return, market) ^ 2, NULL) AS r_squared
FROM paired GROUP BY ALL HAVING count(*) >= 30
