-- At each instant, all rows of the highest batch, or the held rows if no batch has any.
SELECT * FROM (FROM bars UNION ALL BY NAME FROM arriving_bars)
WHERE adjustment IN ('UNADJUSTED', 'contin_UNadj')
QUALIFY batch_id IS NOT DISTINCT FROM
        max(batch_id) OVER (PARTITION BY asset_type, adjustment, timeframe, ticker, ts)
