-- Each symbol's listed dates against the days it has bars for.
WITH listed AS (
    SELECT asset_type, ticker AS symbol, is_delisted,
           min(start_date) AS listed_from, max(end_date) AS listed_to
    FROM listings GROUP BY ALL
), traded AS (
    SELECT asset_type, regexp_replace(ticker, '-DELISTED$', '') AS symbol,
           ends_with(ticker, '-DELISTED') AS is_delisted,
           min(timezone('America/New_York', ts)::DATE) AS first_day,
           max(timezone('America/New_York', ts)::DATE) AS last_day
    FROM bars WHERE asset_type <> 'futures' OR adjustment <> 'UNADJUSTED' GROUP BY ALL
)
SELECT *, CASE WHEN first_day IS NULL THEN 'no_bars'
               WHEN listed_from IS NULL THEN 'unlisted'
               WHEN first_day < listed_from OR last_day > listed_to THEN 'outside'
               WHEN first_day = listed_from AND last_day = listed_to THEN 'complete'
               ELSE 'partial' END AS status
FROM listed FULL JOIN traded USING (asset_type, symbol, is_delisted)
