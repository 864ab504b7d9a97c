-- Each day's contracts by delivery, against the front one.
WITH contracts AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day, ticker[:-4] AS root,
           make_date(2000 + try_cast(ticker[-2:] AS INT), instr('FGHJKMNQUVXZ', ticker[-3]), 1) AS delivery
    FROM bars
    WHERE asset_type = 'futures' AND adjustment = 'UNADJUSTED' AND timeframe = '1day'
      AND regexp_full_match(ticker, '.+[FGHJKMNQUVXZ][0-9]{2}')
), closes AS (
    SELECT root, day, ticker AS contract, delivery, last(close ORDER BY ts, close) AS close
    FROM contracts WHERE close > 0 GROUP BY ALL
)
SELECT root, day, contract, delivery, (row_number() OVER curve)::INT AS position, close,
       close - first(close) OVER curve AS spread,
       ln(close / first(close) OVER curve) * 12
           / nullif(date_diff('month', first(delivery) OVER curve, delivery), 0) AS carry
FROM closes
WINDOW curve AS (PARTITION BY root, day ORDER BY delivery)
