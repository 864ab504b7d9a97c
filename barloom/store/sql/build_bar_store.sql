-- The store gives back exactly the bars that were written to it.
SELECT * FROM bars
