-- Stale series and series with missing days, grouped by the archive that carries them.
WITH days AS (
    SELECT DISTINCT asset_type, adjustment, timeframe, ticker,
           timezone('America/New_York', ts)::DATE AS day
    FROM bars
), series AS (
    SELECT * EXCLUDE (day), min(day) AS first_day, max(day) AS last_day, count(*) AS held_days
    FROM days GROUP BY ALL
), findings AS (
    SELECT *, CASE
        WHEN adjustment LIKE 'contin_adj%' THEN EXISTS (
            FROM contract_dates WHERE root = s.ticker AND contract IS NOT NULL AND date > last_day)
        WHEN adjustment LIKE 'adj_split%' THEN EXISTS (
            FROM splits e
            WHERE e.asset_type = s.asset_type AND e.ticker = s.ticker AND ratio > 0 AND date > last_day
        ) OR (adjustment = 'adj_splitdiv' AND EXISTS (
            FROM dividends e
            WHERE e.asset_type = s.asset_type AND e.ticker = s.ticker AND amount > 0 AND date > last_day
        )) END AS is_stale,
        if(timeframe = '1day', (
            SELECT count(DISTINCT day) FROM days d
            WHERE d.asset_type = s.asset_type AND d.timeframe = '1day'
              AND day BETWEEN first_day AND last_day
        ) - held_days, 0) AS missed,
        CASE WHEN asset_type = 'stock' AND ends_with(ticker, '-DELISTED') THEN 'delisted'
             WHEN asset_type = 'futures' AND adjustment = 'UNADJUSTED' THEN 'contracts'
             ELSE 'bars' END AS kind
    FROM series s
), judged AS (
    SELECT *, if(kind = 'bars' AND asset_type IN ('stock', 'etf'), upper(ticker[1]), NULL) AS letter,
           CASE WHEN asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED'
                     AND timeframe NOT IN ('1min', '1day') THEN 'unadjusted_timeframe'
                WHEN NOT regexp_full_match(letter, '[A-Z]') THEN 'bad_letter'
                ELSE 'ok' END AS verdict
    FROM findings WHERE is_stale OR missed > 0
), requests AS (
    SELECT *, if(kind = 'bars', 'full', NULL) AS period, letter AS ticker_range,
           unnest(CASE kind WHEN 'delisted' THEN ['1', '2', '3', '4', '5']
                            WHEN 'contracts' THEN ['archive', 'update'] ELSE [NULL] END) AS selector
    FROM judged WHERE verdict = 'ok'
    UNION ALL BY NAME
    SELECT * EXCLUDE (kind), ticker AS unreachable_ticker FROM judged WHERE verdict != 'ok'
)
SELECT asset_type, adjustment, timeframe, kind, period, ticker_range, selector, verdict,
       unreachable_ticker, count(*) FILTER (is_stale) AS stale_series,
       count(*) FILTER (missed > 0) AS series_with_gaps, sum(missed)::BIGINT AS missing_days
FROM requests GROUP BY ALL
