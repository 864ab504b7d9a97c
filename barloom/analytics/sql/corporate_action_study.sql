-- Returns around each kind of event, less what the ticker's earlier line on the market predicts.
WITH closes AS (
    SELECT ticker, timezone('America/New_York', ts)::DATE AS day, last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type = 'stock' AND adjustment = 'UNADJUSTED' AND timeframe = '1day' AND close > 0
    GROUP BY ALL
), steps AS (
    SELECT *, lag(day) OVER by_day AS since, lag(close) OVER by_day AS previous,
           row_number() OVER by_day AS number
    FROM closes WINDOW by_day AS (PARTITION BY ticker ORDER BY day) QUALIFY number > 1
), actions AS (
    SELECT *, CASE WHEN ratio > 1 THEN 'split' WHEN ratio < 1 THEN 'reverse_split'
                   WHEN amount > 0 THEN 'dividend' END AS kind
    FROM (FROM splits WHERE ratio > 0 UNION ALL BY NAME FROM dividends WHERE amount > 0)
    WHERE asset_type = 'stock'
), returns AS MATERIALIZED (
    SELECT *, avg(gain) OVER (PARTITION BY day) AS market
    FROM (SELECT s.ticker, day, number, list(DISTINCT kind) FILTER (kind IS NOT NULL) AS kinds,
                 (close * coalesce(product(ratio), 1) + coalesce(sum(amount), 0)) / previous - 1 AS gain
          FROM steps s LEFT JOIN actions a ON a.ticker = s.ticker AND date > since AND date <= day
          GROUP BY s.ticker, day, number, close, previous)
), models AS (
    SELECT e.ticker, e.number, kind,
           regr_slope(gain, market) AS beta, regr_intercept(gain, market) AS alpha
    FROM (SELECT ticker, number, unnest(kinds) AS kind FROM returns) e
    JOIN returns r ON r.ticker = e.ticker AND r.number - e.number BETWEEN -125 AND -6
    GROUP BY ALL HAVING count(*) >= 20 AND min(market) < max(market)
), effects AS (
    SELECT kind, (r.number - m.number)::INT AS day_offset, count(*) AS events,
           avg(gain - alpha - beta * market) AS mean_abnormal,
           stddev_samp(gain - alpha - beta * market) AS stddev_abnormal
    FROM models m JOIN returns r ON r.ticker = m.ticker AND abs(r.number - m.number) <= 5
    GROUP BY ALL
)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY kind ORDER BY day_offset) AS cumulative_abnormal
FROM effects
