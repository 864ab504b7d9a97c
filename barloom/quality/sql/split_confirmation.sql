-- Each split beside the jumps of the unadjusted close on and around its first trading day.
WITH closes AS (
    SELECT asset_type, ticker, timezone('America/New_York', ts)::DATE AS day,
           last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE asset_type IN ('stock', 'etf') AND adjustment = 'UNADJUSTED' AND timeframe = '1day'
      AND close > 0
    GROUP BY ALL
), jumps AS (
    SELECT asset_type, ticker, day, lag(day) OVER by_day AS previous_day,
           lag(close) OVER by_day / close AS jump,
           lag(close, 2) OVER by_day / lag(close) OVER by_day AS jump_before,
           close / lead(close) OVER by_day AS jump_after
    FROM closes
    WINDOW by_day AS (PARTITION BY asset_type, ticker ORDER BY day)
), applied AS (
    SELECT asset_type, ticker, day, jump, jump_before, jump_after, product(ratio) AS shares
    FROM jumps JOIN splits USING (asset_type, ticker)
    WHERE ratio > 0 AND date > previous_day AND date <= day
    GROUP BY ALL
)
SELECT asset_type, ticker, day, shares AS ratio, jump,
       CASE WHEN 2 * abs(ln(jump / shares)) < abs(ln(shares)) THEN 'confirmed'
            WHEN 2 * abs(ln(jump_before / shares)) < abs(ln(shares)) THEN 'dated_late'
            WHEN 2 * abs(ln(jump_after / shares)) < abs(ln(shares)) THEN 'dated_early'
            ELSE 'unconfirmed' END AS status
FROM applied WHERE shares <> 1
