-- Stock minute bars of six New York days, regular session only.
SELECT * FROM bars
WHERE asset_type = 'stock' AND timeframe = '1min'
  AND timezone('America/New_York', ts)::DATE BETWEEN '2026-10-29' AND '2026-11-03'
  AND strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59'
