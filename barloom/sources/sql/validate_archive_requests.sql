-- The first rule of the vendor's offer that each request breaks.
SELECT archive_id, CASE
    WHEN kind = 'bars' AND period IS NULL THEN 'no_period'
    WHEN kind IN ('bars', 'delisted') AND asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED'
     AND timeframe NOT IN ('1min', '1day') THEN 'unadjusted_timeframe'
    WHEN kind <> 'bars' THEN 'ok'
    WHEN asset_type IN ('stock', 'etf') AND period = 'full' AND ticker_range IS NULL
        THEN 'letter_missing'
    WHEN ticker_range IS NOT NULL AND (asset_type NOT IN ('stock', 'etf') OR period <> 'full')
        THEN 'letter_not_allowed'
    WHEN NOT regexp_full_match(ticker_range, '[A-Za-z]') THEN 'bad_letter'
    WHEN period <> 'full' AND adjustment NOT IN ('UNADJUSTED', 'contin_UNadj')
        THEN 'restated_increment'
    ELSE 'ok' END AS verdict
FROM bar_archives
