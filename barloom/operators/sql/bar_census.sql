-- Counts by bar type, with subtotals and a grand total.
SELECT coalesce(asset_type, '*') AS asset_type, coalesce(adjustment, '*') AS adjustment,
       coalesce(timeframe, '*') AS timeframe,
       count(DISTINCT (asset_type, adjustment, timeframe, ticker)) AS series,
       count(DISTINCT ticker) AS tickers, count(*) AS "rows",
       count(volume) AS with_volume, count(open_interest) AS with_open_interest,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM bars GROUP BY ROLLUP (bars.asset_type, bars.adjustment, bars.timeframe)
