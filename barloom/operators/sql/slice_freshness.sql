-- Each slice's newest bar against the vendor's last update.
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
SELECT bundle_id, asset_type, adjustment, timeframe, letter, last_ts,
       CASE WHEN last_ts IS NULL THEN 'absent'
            WHEN timezone('America/New_York', last_ts)::DATE >= last_update THEN 'current'
            ELSE 'stale' END AS status,
       force_refresh OR status <> 'current' AS must_load
FROM held
