"""Expand bundles (universes to keep up to date) into load plans and check them against the catalog."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    upper,
    when,
)

from barloom import model
from barloom.functions.clock import market_day
from barloom.model import BAR_TYPE_KEYS
from barloom.plans.joins import lookup_join
from barloom.sources.requests import lacks_unadjusted_timeframe
from barloom.sources.tables import create_small_table


@dataclass(frozen=True)
class Bundle:
    """The universe for one asset type. Defaults to all five timeframes and ticker initials A to Z."""

    asset_type: str
    adjustment: str = "UNADJUSTED"
    timeframes: Sequence[str] = ()
    ticker_range: Sequence[str] = ()
    delisted_archives: Sequence[str] = ()
    contract_timeframes: Sequence[str] = ()
    include_splits: bool = False
    include_dividends: bool = False
    include_contract_dates: bool = False

    def __post_init__(self) -> None:
        model.require_one_of(self.asset_type, model.ASSET_TYPES, "asset_type")
        model.require_one_of(self.adjustment, model.ADJUSTMENTS, "adjustment")
        for timeframe in (*self.timeframes, *self.contract_timeframes):
            model.require_one_of(timeframe, model.TIMEFRAMES, "timeframe")

    def to_table(
        self,
        spark: SparkSession,
        last_update: date,
        refresh: bool = False,
        bundle_id: int = 1,
    ) -> DataFrame:
        """Convert to a single-row bundles table. ``last_update`` is the vendor's last publish date."""
        values = asdict(self)
        for name in (
            "timeframes",
            "ticker_range",
            "delisted_archives",
            "contract_timeframes",
        ):
            values[name] = list(values[name])
        if isinstance(last_update, datetime):
            last_update = last_update.date()
        values.update(
            bundle_id=bundle_id, force_refresh=refresh, last_update=last_update
        )
        return create_small_table(spark, model.BUNDLE_SCHEMA, [values])


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read bundles from a JSON array of objects. Missing boolean flags default to false."""
    bundles = spark.read.json(
        path, model.BUNDLE_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return bundles.fillna(False)


def build_load_plan(bundles: DataFrame) -> DataFrame:
    """Expand bundles into one row per archive or side table to load; also serves as a dry run.

    Each row has a ``kind``, a bar type and a ``selector``: a ticker initial, a delisted archive,
    ``archive`` or ``update`` for contracts, or empty. Unsupported combinations are omitted. Sort by
    ``step``, ``kind`` and ``selector`` for a bundle's load order: each timeframe, then side tables.
    """
    asset_type = col("asset_type")
    timeframe = col("timeframe")
    empty_selector = lit([""])
    is_equity = asset_type.isin(*model.EQUITY_TYPES)
    is_futures = asset_type == "futures"
    initials = _distinct_or_default(transform("ticker_range", upper), ascii_uppercase)
    has_contracts = is_futures & array_contains("contract_timeframes", timeframe)
    archives = {
        "bars": when(is_equity, initials).otherwise(empty_selector),
        "delisted": when(
            asset_type == "stock", _distinct_or_default(col("delisted_archives"), ())
        ),
        "contracts": when(has_contracts, lit(list(model.CONTRACT_HALVES))),
    }
    side_tables = {
        "splits": when(is_equity & col("include_splits"), empty_selector),
        "dividends": when(is_equity & col("include_dividends"), empty_selector),
        "contin_audit": when(
            is_futures & col("include_contract_dates"), empty_selector
        ),
    }
    # Side tables are loaded in a final step with a null timeframe.
    steps = array_append(
        _distinct_or_default(col("timeframes"), model.TIMEFRAMES), None
    )
    selectors = when(timeframe.isNull(), _as_map(side_tables)).otherwise(
        _as_map(archives)
    )
    return (
        bundles.fillna("UNADJUSTED", ["adjustment"])
        .select("*", posexplode(steps).alias("step", "timeframe"))
        .filter(timeframe.isNull() | ~lacks_unadjusted_timeframe())
        .select("*", explode(selectors).alias("kind", "selectors"))
        .selectExpr(
            "bundle_id",
            "step",
            "kind",
            "asset_type",
            """CASE WHEN timeframe IS NULL THEN ''
                    WHEN kind = 'contracts' THEN 'UNADJUSTED'
                    ELSE adjustment END AS adjustment""",
            "coalesce(timeframe, '') AS timeframe",
            "explode(selectors) AS selector",
            "last_update",
            "force_refresh",
        )
    )


def get_plan_status(bundles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the load plan with catalog statistics and a ``must_load`` flag for each row.

    A slice of kind ``bars`` gets ``tickers``, ``rows``, ``last_ts`` and a ``status``: absent,
    stale, or current once its latest bar reaches the vendor's last update. The catalog does not
    track which series came from other kinds of row, so those have nulls and are always loaded.
    """
    plan = build_load_plan(bundles)
    slice_key = ["kind", *BAR_TYPE_KEYS, "selector"]
    slices = plan.filter("kind = 'bars'").select(slice_key).distinct()
    slice_stats = (
        lookup_join(
            catalog, slices, BAR_TYPE_KEYS, where=expr("startswith(ticker, selector)")
        )
        .groupBy(slice_key)
        .agg(
            count("*").alias("tickers"),
            F.sum("rows").alias("rows"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    is_slice = col("kind") == "bars"
    status = (
        when(col("last_ts").isNull(), "absent")
        .when(market_day("last_ts") >= col("last_update"), "current")
        .otherwise("stale")
    )
    counts = {
        name: when(is_slice, coalesce(name, lit(0))) for name in ("tickers", "rows")
    }
    return (
        plan.join(slice_stats, slice_key, "left")
        .withColumns({**counts, "status": when(is_slice, status)})
        .withColumn(
            "must_load", expr("force_refresh OR status IS DISTINCT FROM 'current'")
        )
    )


def _distinct_or_default(array_col: Column, default: Sequence[str]) -> Column:
    """Return an array's distinct non-null entries, or ``default`` if it has none."""
    entries = array_distinct(array_compact(array_col))
    return when(array_size(entries) > 0, entries).otherwise(lit(list(default)))


def _as_map(selectors: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(selectors)), array(*selectors.values()))
