-- The vendor's continuous closes beside stitched ones that carry the steps of all later rolls.
WITH rolls AS (
    SELECT root, date, max(contract) AS contract,
           lag(max(contract)) OVER by_date AS outgoing, lead(date) OVER by_date AS next_date
    FROM futures_rolls WHERE date IS NOT NULL AND contract IS NOT NULL
    GROUP BY root, date
    WINDOW by_date AS (PARTITION BY root ORDER BY date)
), closes AS (
    SELECT adjustment, timeframe, ticker, ts, max(close) AS close,
           timezone('America/New_York', ts)::DATE AS day
    FROM futures_bars WHERE asset_type = 'futures' GROUP BY ALL
), contracts AS (
    FROM closes WHERE adjustment = 'UNADJUSTED' AND close IS NOT NULL
), vendor AS (
    SELECT adjustment, timeframe, ticker AS root, ts, close AS vendor_close FROM closes
    WHERE adjustment IN ('contin_UNadj', 'contin_adj_ratio', 'contin_adj_absolute')
), steps AS (
    SELECT root, date, n.timeframe, last(n.close - o.close ORDER BY n.ts) AS shift,
           last(n.close / o.close ORDER BY n.ts) FILTER (n.close > 0 AND o.close > 0) AS ratio
    FROM rolls
    JOIN contracts n ON n.ticker = contract AND n.day < date
    JOIN contracts o ON o.ticker = outgoing AND o.timeframe = n.timeframe AND o.ts = n.ts
    GROUP BY ALL
), stitched AS (
    SELECT v.adjustment, c.timeframe, r.root, c.ts, r.contract,
           CASE v.adjustment WHEN 'contin_adj_ratio' THEN c.close * coalesce(product(ratio), 1)
                             WHEN 'contin_adj_absolute' THEN c.close + coalesce(sum(shift), 0)
                             ELSE c.close END AS stitched_close
    FROM contracts c
    JOIN rolls r ON ticker = contract AND day >= r.date AND day < coalesce(next_date, 'infinity')
    JOIN (SELECT DISTINCT adjustment, timeframe, root FROM vendor) v
      ON v.root = r.root AND v.timeframe = c.timeframe
    LEFT JOIN steps s ON s.root = r.root AND s.timeframe = c.timeframe AND s.date > day
    GROUP BY v.adjustment, c.timeframe, r.root, c.ts, r.contract, c.close
)
SELECT adjustment, timeframe, root, ts, contract, vendor_close, stitched_close,
       CASE WHEN vendor_close IS NULL THEN 'no_vendor_bar'
            WHEN stitched_close IS NULL THEN 'no_stitched_bar'
            WHEN abs(vendor_close - stitched_close) > 0.0001 * (1 + abs(vendor_close)) THEN 'differs'
            ELSE 'agrees' END AS status
FROM (FROM vendor WHERE vendor_close IS NOT NULL)
FULL JOIN stitched USING (adjustment, timeframe, root, ts)
