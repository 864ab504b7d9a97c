-- The months in which some bar occurs more or less often after the merge, found bar by bar.
WITH merged AS (
    FROM (SELECT * FROM bars UNION ALL BY NAME
          SELECT * FROM arriving_bars WHERE adjustment IN ('UNADJUSTED', 'contin_UNadj'))
    QUALIFY rank() OVER (
        PARTITION BY asset_type, adjustment, timeframe, ticker, ts ORDER BY batch_id DESC NULLS LAST) = 1
), copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS held, count(*) FILTER (is_new) AS kept
    FROM (SELECT *, false AS is_new FROM bars UNION ALL BY NAME
          SELECT * EXCLUDE (batch_id), true AS is_new FROM merged)
    GROUP BY ALL
)
SELECT asset_type, adjustment, timeframe, ticker,
       date_trunc('month', timezone('America/New_York', ts))::DATE AS month,
       CASE WHEN sum(held) = 0 THEN 'added' WHEN sum(kept) = 0 THEN 'dropped' ELSE 'changed' END AS status,
       sum(held)::BIGINT AS rows_before, sum(kept)::BIGINT AS rows
FROM copies GROUP BY ALL HAVING bool_or(held <> kept)
