-- Every item of every bundle's plan; slices of bars also say what is held.
WITH frames AS (
    SELECT DISTINCT bundles.* REPLACE (coalesce(adjustment, 'UNADJUSTED') AS adjustment), timeframe
    FROM bundles, unnest(
        if(list_count(timeframes) > 0, timeframes, ['1min', '5min', '30min', '1hour', '1day'])
    ) AS listed(timeframe)
    WHERE timeframe IS NOT NULL
      AND (asset_type NOT IN ('stock', 'etf') OR adjustment <> 'UNADJUSTED' OR timeframe IN ('1min', '1day'))
), slices AS (
    SELECT DISTINCT frames.*, upper(entry) AS letter
    FROM frames, unnest(CASE WHEN asset_type NOT IN ('stock', 'etf') THEN ['']
                             WHEN list_count(ticker_range) > 0 THEN ticker_range
                             ELSE [chr(code::INT) FOR code IN range(65, 91)] END) AS listed(entry)
    WHERE entry IS NOT NULL
), held AS (
    SELECT bundle_id, asset_type, adjustment, timeframe, letter, last_update, force_refresh,
           count(DISTINCT ticker) FILTER (starts_with(ticker, letter)) AS tickers,
           count(*) FILTER (starts_with(ticker, letter)) AS "rows",
           max(ts) FILTER (starts_with(ticker, letter)) AS last_ts
    FROM slices LEFT JOIN bars USING (asset_type, adjustment, timeframe)
    GROUP BY ALL
)
SELECT bundle_id, 'bars' AS kind, asset_type, adjustment, timeframe, letter AS selector, tickers, "rows"
FROM held
UNION
SELECT bundle_id, 'delisted', asset_type, adjustment, timeframe, entry, NULL, NULL
FROM frames, unnest(delisted_archives) AS listed(entry)
WHERE asset_type = 'stock' AND entry IS NOT NULL
UNION
SELECT bundle_id, 'contracts', asset_type, 'UNADJUSTED', timeframe, half, NULL, NULL
FROM frames, (VALUES ('archive'), ('update')) AS halves(half)
WHERE asset_type = 'futures' AND list_contains(contract_timeframes, timeframe)
UNION
SELECT bundle_id, kind, asset_type, '', '', '', NULL, NULL
FROM bundles, (VALUES ('splits'), ('dividends'), ('contin_audit')) AS kinds(kind)
WHERE CASE kind WHEN 'splits' THEN include_splits AND asset_type IN ('stock', 'etf')
                WHEN 'dividends' THEN include_dividends AND asset_type IN ('stock', 'etf')
                ELSE include_contract_dates AND asset_type = 'futures' END
