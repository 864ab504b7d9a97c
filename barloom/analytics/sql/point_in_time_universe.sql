-- Each month's 25 largest dollar volumes, counted on listed days only.
WITH days AS (
    SELECT ticker, timezone('America/New_York', ts)::DATE AS day,
           last(close * volume ORDER BY ts, close, volume) AS traded
    FROM bars
    WHERE asset_type = 'stock' AND adjustment = 'UNADJUSTED' AND timeframe = '1day'
      AND close > 0 AND volume > 0
    GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', day)::DATE AS month, ticker,
           sum(traded) AS dollar_volume, count(*) AS days
    FROM days d
    WHERE EXISTS (
        FROM listings l
        WHERE asset_type = 'stock' AND l.ticker || if(is_delisted, '-DELISTED', '') = d.ticker
          AND day BETWEEN start_date AND end_date
    )
    GROUP BY ALL
)
SELECT month, ticker,
       (row_number() OVER (PARTITION BY month ORDER BY dollar_volume DESC, ticker))::INT AS rank,
       dollar_volume, days
FROM totals QUALIFY rank <= 25
