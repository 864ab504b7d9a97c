-- Each period's span after the merge. It is rewritten if an increment that reaches back falls in it.
WITH merged AS (
    SELECT *, max(ts) FILTER (batch_id IS NULL) OVER series
              >= min(ts) FILTER (batch_id IS NOT NULL) OVER series AS reaches_back
    FROM (SELECT * FROM bars UNION ALL BY NAME
          SELECT * FROM arriving_bars WHERE adjustment IN ('UNADJUSTED', 'contin_UNadj'))
    WINDOW series AS (PARTITION BY asset_type, adjustment, timeframe, ticker)
    QUALIFY rank() OVER (
        PARTITION BY asset_type, adjustment, timeframe, ticker, ts ORDER BY batch_id DESC NULLS LAST) = 1
)
SELECT asset_type, adjustment, timeframe, ticker,
       date_trunc(if(timeframe IN ('1min', '5min'), 'month', 'year'),
                  timezone('America/New_York', ts))::DATE AS period,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows,
       CASE WHEN count(batch_id) = 0 THEN 'untouched'
            WHEN bool_or(reaches_back) THEN 'rewritten' ELSE 'appended' END AS action
FROM merged GROUP BY ALL
