-- Every bar with the first reason not to keep it.
WITH ranked AS (
    SELECT *, CASE
        WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
        WHEN least(open, high, low, close) <= 0 AND adjustment <> 'contin_adj_absolute'
            THEN 'non_positive_price'
        WHEN high < low OR high < open OR high < close OR low > open OR low > close THEN 'bad_range'
        WHEN volume < 0 THEN 'negative_volume' END AS fault
    FROM bars
), judged AS MATERIALIZED (
    SELECT * EXCLUDE (fault), CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER best > rank() OVER best THEN 'repeated'
        WHEN rank() OVER best > 1 THEN 'superseded' END AS verdict
    FROM ranked
    WINDOW best AS (
        PARTITION BY asset_type, adjustment, timeframe, ticker, ts, fault
        ORDER BY volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC,
                 open_interest DESC NULLS LAST)
)
FROM judged WHERE verdict IS NOT NULL
UNION ALL
SELECT * EXCLUDE (verdict),
       if(timeframe <> '1day' AND close > 0 AND count(*) OVER around >= 4
          AND abs(close / median(close) OVER around - 1) > 0.1, 'spike', 'kept')
FROM judged WHERE verdict IS NULL
WINDOW around AS (
    PARTITION BY asset_type, adjustment, timeframe, ticker, close > 0,
                 timezone('America/New_York', ts)::DATE
    ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
