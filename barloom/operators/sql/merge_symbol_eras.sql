-- Stock bars under their bare symbol, unless its two eras overlap.
WITH stocks AS (
    SELECT * REPLACE (regexp_replace(ticker, '-DELISTED$', '') AS ticker),
           ends_with(ticker, '-DELISTED') AS from_delisted
    FROM bars WHERE asset_type = 'stock'
), overlapping AS (
    SELECT adjustment, timeframe, ticker FROM stocks GROUP BY ALL
    HAVING min(ts) FILTER (from_delisted) <= max(ts) FILTER (NOT from_delisted)
       AND min(ts) FILTER (NOT from_delisted) <= max(ts) FILTER (from_delisted)
)
SELECT * FROM stocks ANTI JOIN overlapping USING (adjustment, timeframe, ticker)
