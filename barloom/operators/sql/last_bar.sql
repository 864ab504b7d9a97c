-- The newest bar under all sixteen patterns of stated and open levels.
SELECT a.asset_type, j.adjustment, t.timeframe, i.initial, max(ts) AS last_ts
FROM bars b,
     unnest([b.asset_type, '*']) AS a(asset_type),
     unnest([b.adjustment, '*']) AS j(adjustment),
     unnest([b.timeframe, '*']) AS t(timeframe),
     unnest([regexp_extract(b.ticker, '^[A-Z]'), '*']) AS i(initial)
WHERE i.initial <> ''
GROUP BY ALL
