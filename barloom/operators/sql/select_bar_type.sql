-- The daily bars of every series.
SELECT * FROM bars WHERE timeframe = '1day'
