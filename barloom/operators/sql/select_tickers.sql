-- The bars of every ticker that some request lists.
SELECT * FROM bars WHERE ticker IN (SELECT unnest(tickers) FROM read_requests)
