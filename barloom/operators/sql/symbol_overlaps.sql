-- Every pair of listing rows of one symbol that share a day.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY start_date, end_date, full_name, is_delisted) AS place
    FROM listings
)
SELECT asset_type, ticker, a.full_name AS name_a, a.is_delisted AS delisted_a,
       b.full_name AS name_b, b.is_delisted AS delisted_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM numbered a JOIN numbered b USING (asset_type, ticker)
WHERE a.place < b.place AND overlap_start <= overlap_end
