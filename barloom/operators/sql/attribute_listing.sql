-- Each bar with every listing that held its symbol on its day.
WITH dated AS (
    SELECT *, regexp_replace(ticker, '-DELISTED$', '') AS symbol,
           timezone('America/New_York', ts)::DATE AS day
    FROM bars
)
SELECT b.* EXCLUDE (symbol, day), full_name, start_date, end_date, is_delisted
FROM dated b
LEFT JOIN listings l
       ON l.asset_type = b.asset_type AND l.ticker = symbol AND day BETWEEN start_date AND end_date
