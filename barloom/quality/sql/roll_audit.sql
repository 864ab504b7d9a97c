-- Each roll beside the days on which its two contracts traded.
WITH traded AS (
    SELECT ticker, timezone('America/New_York', min(ts))::DATE AS first_day,
           timezone('America/New_York', max(ts))::DATE AS last_day
    FROM bars WHERE asset_type = 'futures' AND adjustment = 'UNADJUSTED' GROUP BY ALL
), dated AS (
    SELECT root, date, max(contract) AS contract FROM contract_dates
    WHERE date IS NOT NULL AND contract IS NOT NULL GROUP BY ALL
), rolls AS (
    SELECT *, lag(contract) OVER by_date AS outgoing, lead(date) OVER by_date AS next_date
    FROM dated WINDOW by_date AS (PARTITION BY root ORDER BY date)
), contracts AS (
    FROM bars WHERE asset_type = 'futures' AND adjustment = 'UNADJUSTED'
), unmeasured AS (
    SELECT root, date, string_agg(timeframe, ' ' ORDER BY timeframe) AS unmeasured_timeframes
    FROM (
        SELECT root, date, timeframe FROM rolls JOIN contracts ON ticker IN (contract, outgoing)
        WHERE contract != outgoing
        EXCEPT
        SELECT root, date, n.timeframe FROM rolls
        JOIN contracts n ON n.ticker = contract AND timezone('America/New_York', n.ts)::DATE < date
        JOIN contracts o ON o.ticker = outgoing AND o.timeframe = n.timeframe AND o.ts = n.ts
        WHERE n.close > 0 AND o.close > 0
    ) GROUP BY ALL
)
SELECT root, date, contract, outgoing, first_day, last_day, unmeasured_timeframes,
       CASE WHEN first_day IS NULL THEN 'no_bars'
            WHEN first_day > date THEN 'starts_late'
            WHEN next_date - last_day > 4 THEN 'ends_early'
            WHEN unmeasured_timeframes IS NOT NULL THEN 'no_overlap'
            ELSE 'ok' END AS status
FROM rolls LEFT JOIN traded ON ticker = contract LEFT JOIN unmeasured USING (root, date)
