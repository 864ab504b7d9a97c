"""The bar store's data model: column groups, schemas and allowed values for each key column."""

from collections.abc import Collection

BAR_TYPE_KEYS = ["asset_type", "adjustment", "timeframe"]
SERIES_KEYS = [*BAR_TYPE_KEYS, "ticker"]
# SERIES_KEYS reordered for sorts and windows, which are faster with a high-cardinality column first.
TICKER_FIRST_KEYS = ["ticker", *BAR_TYPE_KEYS]
INSTRUMENT_KEYS = ["asset_type", "ticker"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = [*PRICE_COLUMNS, "volume", "open_interest"]
BAR_COLUMNS = ["ts", *VALUE_COLUMNS, *SERIES_KEYS]
SPAN_COLUMNS = ["first_ts", "last_ts", "rows"]
HOLDER_COLUMNS = ["full_name", "start_date", "end_date", "is_delisted"]
LISTING_COLUMNS = ["ticker", *HOLDER_COLUMNS, "asset_type"]

SERIES_SCHEMA = "asset_type string, adjustment string, timeframe string, ticker string"
SPAN_SCHEMA = "first_ts timestamp, last_ts timestamp, rows bigint"
BAR_SCHEMA = (
    "ts timestamp, open double, high double, low double, close double, "
    f"volume bigint, open_interest bigint, {SERIES_SCHEMA}"
)
BATCH_SCHEMA = f"batch_id bigint, {BAR_SCHEMA}"
REQUEST_SCHEMA = (
    "archive_id bigint, kind string, asset_type string, adjustment string, timeframe string, "
    "period string, ticker_range string, selector string"
)
SPLIT_SCHEMA = "ticker string, date date, ratio double, asset_type string"
DIVIDEND_SCHEMA = "ticker string, date date, amount double, asset_type string"
ROLL_SCHEMA = "root string, date date, contract string"
LISTING_SCHEMA = (
    "ticker string, full_name string, start_date date, end_date date, "
    "is_delisted boolean, asset_type string"
)
BUNDLE_SCHEMA = (
    "bundle_id bigint, asset_type string, adjustment string, timeframes array<string>, "
    "ticker_range array<string>, delisted_archives array<string>, "
    "contract_timeframes array<string>, include_splits boolean, include_dividends boolean, "
    "include_contract_dates boolean, force_refresh boolean, last_update date"
)

# Schemas of the tables in a data directory, by table name.
TABLE_SCHEMAS = {
    "bars": BAR_SCHEMA,
    "listings": LISTING_SCHEMA,
    "splits": SPLIT_SCHEMA,
    "dividends": DIVIDEND_SCHEMA,
    "contract_dates": ROLL_SCHEMA,
    "timeframe_bars": BAR_SCHEMA,
    "futures_bars": BAR_SCHEMA,
    "futures_rolls": ROLL_SCHEMA,
    "bundles": BUNDLE_SCHEMA,
    "arriving_bars": BATCH_SCHEMA,
    "bar_archives": f"{REQUEST_SCHEMA}, content binary",
    "payload_lines": (
        "delivery_id bigint, asset_type string, adjustment string, timeframe string, "
        "member string, line_no bigint, line string"
    ),
    "metafile_lines": (
        "line_id bigint, asset_type string, kind string, served_on date, member string, line string"
    ),
    "listing_lines": "line_id bigint, asset_type string, served_on date, line string",
    "read_requests": (
        "request_id bigint, asset_type string, adjustment string, timeframe string, "
        "tickers array<string>, start_date date, end_date date, hours string"
    ),
}

# Vendor values for each key column and request field, as they appear in files and directory names.
ASSET_TYPES = ("stock", "etf", "index", "futures", "crypto", "fx", "options")
RAW_ADJUSTMENTS = ("UNADJUSTED", "contin_UNadj")
RESTATED_ADJUSTMENTS = (
    "adj_split",
    "adj_splitdiv",
    "contin_adj_ratio",
    "contin_adj_absolute",
)
TIMEFRAME_SECONDS = {
    "1min": 60,
    "5min": 300,
    "30min": 1800,
    "1hour": 3600,
    "1day": 86400,
}
PERIODS = ("full", "month", "week", "day")
ARCHIVE_KINDS = ("bars", "delisted", "contracts")
DELISTED_ARCHIVES = ("1", "2", "3", "4", "5")
DELISTED_UPDATES = ("week", "year")
CONTRACT_HALVES = ("archive", "update")
METAFILE_KINDS = ("splits", "dividends", "company_profiles", "contin_audit")
DELISTED_SUFFIX = "-DELISTED"

ADJUSTMENTS = (*RAW_ADJUSTMENTS, *RESTATED_ADJUSTMENTS)
TIMEFRAMES = tuple(TIMEFRAME_SECONDS)
TRADING_HOURS = ("all", "regular")
EQUITY_TYPES = ("stock", "etf")
SESSION_TYPES = ("stock", "etf", "index")
UNADJUSTED_EQUITY_TIMEFRAMES = ("1min", "1day")


def require_one_of(value: str | None, allowed: Collection[str], arg_name: str) -> None:
    """Raise ``ValueError`` if ``value`` is not allowed, so a typo does not silently match nothing."""
    if value not in allowed:
        raise ValueError(
            f"{arg_name} must be one of {', '.join(allowed)}; got {value!r}"
        )


def parse_bar_type_filter(
    asset_type: str | None, adjustment: str | None, timeframe: str | None
) -> dict[str, str]:
    """Validate a partial bar type and return its values by column; ``None`` matches any value."""
    filters = {}
    for column, value, allowed in (
        ("asset_type", asset_type, ASSET_TYPES),
        ("adjustment", adjustment, ADJUSTMENTS),
        ("timeframe", timeframe, TIMEFRAMES),
    ):
        if value is not None:
            require_one_of(value, allowed, column)
            filters[column] = value
    return filters
