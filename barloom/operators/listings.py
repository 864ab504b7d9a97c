"""Look up, join and audit listings, which record who held a symbol and when.

Listings have no unique key: symbols are reused, holders overlap and rows may be duplicated. These
operators do not deduplicate rows unless documented otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, least, lit, struct

from barloom.functions.clock import market_day
from barloom.functions.symbols import base_symbol, is_delisted
from barloom.model import HOLDER_COLUMNS, INSTRUMENT_KEYS, LISTING_COLUMNS
from barloom.operators.reads import explode_requested_tickers
from barloom.plans.joins import interval_join
from barloom.plans.session import spread


def to_listing_intervals(listings: DataFrame) -> DataFrame:
    """Convert listings to validity intervals per ``symbol``, dropping invalid date ranges."""
    return listings.filter("start_date <= end_date").selectExpr(
        "asset_type",
        "ticker AS symbol",
        *HOLDER_COLUMNS,
        "start_date AS valid_from",
        "end_date AS valid_to",
    )


def get_requested_listings(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return all listings of each requested symbol, filtered by the request's asset type if set."""
    request_keys = explode_requested_tickers(requests).select(
        "request_id", struct(*INSTRUMENT_KEYS).alias("key")
    )
    # Key each listing both with and without its asset type to allow an equi-join.
    wildcard_key = struct(lit(None).cast("string").alias("asset_type"), "ticker")
    keyed_listings = listings.withColumn(
        "key", explode(array(struct(*INSTRUMENT_KEYS), wildcard_key))
    )
    return request_keys.join(keyed_listings, "key").select(
        "request_id", *LISTING_COLUMNS
    )


def with_holders(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join each bar to its symbol's listings active that day, giving one row per match."""
    bars = bars.withColumn("symbol", base_symbol(col("ticker")))
    join_keys = ["asset_type", "symbol"]
    return interval_join(
        bars, to_listing_intervals(listings), join_keys, market_day(), "left"
    ).drop("symbol")


def find_overlapping_listings(listings: DataFrame) -> DataFrame:
    """Return pairs of overlapping listing rows for the same symbol, with their shared date range.

    Two intervals overlap when one contains the other's start, so start dates are joined to
    intervals and non-overlapping holders are never paired. Duplicate rows are grouped for the join,
    then exploded back into one row per pair at the end.
    """
    holder = struct("start_date", "end_date", "full_name", "is_delisted")
    holder_counts = (
        listings.filter("start_date <= end_date")
        .groupBy(*INSTRUMENT_KEYS, holder.alias("holder"))
        .count()
    )
    earlier = holder_counts.selectExpr(
        *INSTRUMENT_KEYS,
        "holder AS a",
        "count AS copies_a",
        "holder.start_date AS valid_from",
        "holder.end_date AS valid_to",
    )
    later = holder_counts.selectExpr(
        *INSTRUMENT_KEYS, "holder AS b", "explode(sequence(1L, count)) AS copy_b"
    )
    return (
        interval_join(
            spread(later, *later.columns), earlier, INSTRUMENT_KEYS, col("b.start_date")
        )
        .filter("a < b OR (a = b AND copy_b > 1)")
        .withColumn(
            "copy_a", expr("explode(sequence(1L, if(a = b, copy_b - 1, copies_a)))")
        )
        .withColumn("overlap_end", least("a.end_date", "b.end_date"))
        .selectExpr(
            *INSTRUMENT_KEYS,
            "a.full_name AS name_a",
            "a.is_delisted AS delisted_a",
            "b.full_name AS name_b",
            "b.is_delisted AS delisted_b",
            "b.start_date AS overlap_start",
            "overlap_end",
            "datediff(overlap_end, b.start_date) + 1 AS overlap_days",
        )
    )


def reconcile_listings(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each symbol's listed date range with the date range of its bars.

    ``status`` is no_bars, unlisted, outside, partial or complete. Individual futures contracts are
    excluded because they never have listings.
    """
    join_keys = ["asset_type", "symbol", "is_delisted"]
    listed_ranges = (
        listings.withColumnRenamed("ticker", "symbol")
        .groupBy(join_keys)
        .agg(
            F.min("start_date").alias("listed_from"),
            F.max("end_date").alias("listed_to"),
        )
    )
    ticker = col("ticker")
    traded_ranges = (
        catalog.filter("NOT (asset_type = 'futures' AND adjustment = 'UNADJUSTED')")
        .withColumns(
            {"symbol": base_symbol(ticker), "is_delisted": is_delisted(ticker)}
        )
        .groupBy(join_keys)
        .agg(
            market_day(F.min("first_ts")).alias("first_day"),
            market_day(F.max("last_ts")).alias("last_day"),
        )
    )
    status_sql = """CASE WHEN first_day IS NULL THEN 'no_bars'
                     WHEN listed_from IS NULL THEN 'unlisted'
                     WHEN first_day < listed_from OR last_day > listed_to THEN 'outside'
                     WHEN first_day > listed_from OR last_day < listed_to THEN 'partial'
                     ELSE 'complete' END"""
    return listed_ranges.join(traded_ranges, join_keys, "full").withColumn(
        "status", expr(status_sql)
    )


def compare_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the holders added, removed, delisted, relisted or renamed between two snapshots.

    Holders are keyed by symbol and start date. End dates are ignored because they change daily.
    """
    join_keys = [*INSTRUMENT_KEYS, "start_date"]

    def aggregate_holders(listings: DataFrame, prefix: str) -> DataFrame:
        return listings.groupBy(join_keys).agg(
            F.max("full_name").alias(f"{prefix}_name"),
            F.max("is_delisted").alias(f"{prefix}_delisted"),
        )

    change_sql = """CASE WHEN old_name IS NULL THEN 'added'
                     WHEN new_name IS NULL THEN 'removed'
                     WHEN new_delisted AND NOT old_delisted THEN 'delisted'
                     WHEN old_delisted AND NOT new_delisted THEN 'relisted'
                     WHEN old_name != new_name THEN 'renamed' END AS change"""
    joined = aggregate_holders(old, "old").join(
        aggregate_holders(new, "new"), join_keys, "full"
    )
    return joined.selectExpr(*join_keys, change_sql, "old_name", "new_name").filter(
        "change IS NOT NULL"
    )
