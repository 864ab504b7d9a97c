-- The faults of each series.
WITH instants AS (
    SELECT asset_type, adjustment, timeframe, ticker, ts,
           count(DISTINCT (open, high, low, close, volume, open_interest, ts)) AS variants
    FROM bars GROUP BY ALL
), variety AS (
    SELECT asset_type, adjustment, timeframe, ticker, sum(variants)::BIGINT AS distinct_rows,
           count(*) FILTER (variants > 1) AS clashing_instants
    FROM instants GROUP BY ALL
)
SELECT asset_type, adjustment, timeframe, ticker, count(*) AS "rows",
       count(*) FILTER (open + high + low + close IS NULL) AS null_price,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS non_positive_price,
       count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close)
           AS bad_range,
       count(*) FILTER (volume < 0) AS negative_volume,
       count(*) - max(distinct_rows) AS repeated_rows, clashing_instants
FROM bars JOIN variety USING (asset_type, adjustment, timeframe, ticker)
GROUP BY ALL
