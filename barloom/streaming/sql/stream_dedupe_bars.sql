-- The latest version of each bar, once the whole stream has arrived.
SELECT * EXCLUDE (batch_id), batch_id, count(*) OVER instant AS versions
FROM arriving_bars
WINDOW instant AS (PARTITION BY asset_type, adjustment, timeframe, ticker, ts)
QUALIFY row_number() OVER (
    instant ORDER BY batch_id DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open_interest DESC NULLS LAST
) = 1
