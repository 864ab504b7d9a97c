-- The weekdays between each asset type's consecutive trading days.
WITH days AS (
    SELECT asset_type, timezone('America/New_York', ts)::DATE AS traded,
           count(DISTINCT (adjustment, ticker)) AS series
    FROM bars WHERE timeframe = '1day' GROUP BY ALL
)
SELECT a.asset_type, a.traded + step::INT AS day, a.series AS series_before, b.series AS series_after
FROM days a ASOF JOIN days b ON a.asset_type = b.asset_type AND a.traded < b.traded,
     range(1, b.traded - a.traded) AS steps(step)
WHERE isodow(day) <= 5
