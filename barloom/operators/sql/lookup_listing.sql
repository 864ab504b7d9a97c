-- The listings of each symbol that a request names.
SELECT request_id, l.*
FROM read_requests r
JOIN listings l ON list_contains(tickers, ticker) AND l.asset_type = coalesce(r.asset_type, l.asset_type)
