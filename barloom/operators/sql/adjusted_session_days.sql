-- Split-adjusted daily bars from one clean minute bar per instant of the session.
WITH kept AS (
    SELECT * FROM bars
    WHERE asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED' AND timeframe = '1min'
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59'
    QUALIFY row_number() OVER (
        PARTITION BY asset_type, ticker, ts
        ORDER BY volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC
    ) = 1
), days AS (
    SELECT asset_type, ticker, timezone('America/New_York', ts)::DATE AS day,
           arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
           sum(volume) AS volume, count(*) AS bars
    FROM kept GROUP BY ALL
), factored AS (
    SELECT *, coalesce((
        SELECT product(ratio ORDER BY date DESC) FROM splits s
        WHERE s.asset_type = b.asset_type AND s.ticker = b.ticker AND ratio > 0 AND date > b.day
    ), 1) AS shares
    FROM days b
)
SELECT asset_type, ticker, day, open / shares AS open, high / shares AS high, low / shares AS low,
       close / shares AS close, round(volume * shares)::BIGINT AS volume, bars
FROM factored
