-- Each bar once for every period, up to its bar type's newest day, that holds it.
WITH dated AS (
    SELECT *, timezone('America/New_York', ts)::DATE AS day,
           max(day) OVER (PARTITION BY asset_type, adjustment, timeframe) AS last_day
    FROM bars
)
SELECT period, dated.* EXCLUDE (day, last_day)
FROM dated, (VALUES ('day'), ('week'), ('month')) AS periods(period)
WHERE day >= date_trunc(period, last_day)
