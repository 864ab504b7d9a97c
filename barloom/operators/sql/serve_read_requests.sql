-- Every request tested against every bar of the series it selects.
WITH requests AS (
    SELECT *, hours <> 'regular' OR coalesce(asset_type IN ('stock', 'etf', 'index'), false) AS is_ok
    FROM read_requests
), wanted AS (
    SELECT request_id, start_date, end_date, hours, s.*
    FROM requests r, (SELECT DISTINCT asset_type, adjustment, timeframe, ticker FROM bars) s
    WHERE is_ok AND s.asset_type = coalesce(r.asset_type, s.asset_type)
      AND s.adjustment = coalesce(r.adjustment, s.adjustment)
      AND s.timeframe = coalesce(r.timeframe, s.timeframe)
      AND (tickers IS NULL OR list_contains(tickers, ticker))
), answers AS (
    SELECT request_id, count(DISTINCT (asset_type, adjustment, timeframe, ticker)) AS series,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS "rows"
    FROM wanted JOIN bars USING (asset_type, adjustment, timeframe, ticker)
    WHERE timezone('America/New_York', ts)::DATE
          BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
      AND (hours <> 'regular'
           OR strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59')
    GROUP BY ALL
)
SELECT request_id, if(is_ok, 'ok', 'no_session') AS status,
       if(is_ok, coalesce(series, 0), NULL) AS series, if(is_ok, coalesce("rows", 0), NULL) AS "rows",
       first_ts, last_ts
FROM requests LEFT JOIN answers USING (request_id)
