-- The stock bars of the regular session.
SELECT * FROM bars
WHERE asset_type = 'stock'
  AND strftime(timezone('America/New_York', ts), '%H:%M') BETWEEN '09:30' AND '15:59'
