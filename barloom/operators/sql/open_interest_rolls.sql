-- The days on which the leader in open interest delivers later than every leader before.
WITH contracts AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day, ticker[:-4] AS root,
           make_date(2000 + try_cast(ticker[-2:] AS INT), instr('FGHJKMNQUVXZ', ticker[-3]), 1) AS delivery
    FROM bars
    WHERE asset_type = 'futures' AND adjustment = 'UNADJUSTED' AND timeframe = '1day'
      AND regexp_full_match(ticker, '.+[FGHJKMNQUVXZ][0-9]{2}')
), leaders AS (
    SELECT root, day, ticker AS contract, delivery FROM contracts WHERE open_interest > 0
    QUALIFY row_number() OVER (PARTITION BY root, day ORDER BY open_interest DESC, delivery) = 1
), rolls AS (
    SELECT * FROM leaders l
    WHERE NOT EXISTS (FROM leaders e WHERE e.root = l.root AND e.day < l.day AND e.delivery >= l.delivery)
)
SELECT root, day, contract, lag(contract) OVER (PARTITION BY root ORDER BY day) AS previous_contract,
       (SELECT min(date) FROM contract_dates v WHERE v.root = r.root AND v.contract = r.contract)
           AS vendor_date
FROM rolls r
