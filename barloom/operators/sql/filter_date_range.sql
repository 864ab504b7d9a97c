-- The bars of four whole New York days.
SELECT * FROM bars
WHERE timezone('America/New_York', ts)::DATE BETWEEN '2026-10-29' AND '2026-11-01'
