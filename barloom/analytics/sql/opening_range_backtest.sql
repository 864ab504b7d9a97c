-- Each session's first breakout from its first half hour, and the first way out of the trade.
WITH minutes AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day,
           timezone('America/New_York', ts)::TIME AS clock
    FROM bars
    WHERE asset_type IN ('stock', 'etf') AND timeframe = '1min' AND clock >= '09:30' AND clock < '16:00'
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
    QUALIFY row_number() OVER (PARTITION BY asset_type, adjustment, ticker, ts
        ORDER BY volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC) = 1
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY asset_type, adjustment, ticker, day) AS session,
           row_number() OVER (PARTITION BY asset_type, adjustment, ticker, day ORDER BY ts) AS n
    FROM minutes
), ranges AS (
    SELECT session, max(high) FILTER (clock < '10:00') AS top,
           min(low) FILTER (clock < '10:00') AS bottom, max(n) AS last_n
    FROM numbered GROUP BY ALL
), signals AS (
    SELECT session, top, bottom, last_n, min(n) + 1 AS n, arg_min(close > top, n) AS is_long
    FROM numbered JOIN ranges USING (session)
    WHERE clock >= '10:00' AND (close > top OR close < bottom) GROUP BY ALL
), entries AS (
    FROM signals JOIN numbered USING (session, n)
), triggers AS (
    SELECT e.session, min(b.n) + 1 AS exit_n,
           arg_min(if(if(is_long, b.close < bottom, b.close > top), 'stop', 'target'), b.n) AS reason
    FROM entries e JOIN numbered b ON b.session = e.session AND b.n >= e.n AND b.n < last_n
    WHERE if(is_long, b.close < bottom OR b.close > e.open + (top - bottom),
                      b.close > top OR b.close < e.open - (top - bottom))
    GROUP BY ALL
)
SELECT e.asset_type, e.adjustment, e.ticker, e.day, if(is_long, 'long', 'short') AS side,
       e.ts AS entry_ts, e.open AS entry_price, x.ts AS exit_ts,
       if(reason IS NULL, x.close, x.open) AS exit_price, coalesce(reason, 'session_end') AS exit_reason,
       (exit_price / entry_price - 1) * if(is_long, 1, -1) AS trade_return
FROM entries e LEFT JOIN triggers t USING (session)
JOIN numbered x ON x.session = e.session AND x.n = coalesce(exit_n, last_n)
