"""Reused stock symbols. The series ``X-DELISTED`` and ``X`` are two eras of the symbol ``X``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    least,
    lit,
    log,
    nvl,
    struct,
    when,
)

from barloom.functions.aggregates import latest_value
from barloom.functions.clock import market_day
from barloom.functions.symbols import base_symbol, is_delisted
from barloom.model import (
    BAR_COLUMNS,
    BAR_TYPE_KEYS,
    DELISTED_SUFFIX,
    HOLDER_COLUMNS,
    VALUE_COLUMNS,
)
from barloom.operators.listings import to_listing_intervals
from barloom.plans.joins import interval_join, lookup_join
from barloom.plans.scratch import materialize

_SYMBOL_SERIES_KEYS = ["adjustment", "timeframe", "symbol"]
_ERA_KEYS = [*_SYMBOL_SERIES_KEYS, "from_delisted"]
_SAME_PRICE_TOLERANCE = 0.005
# This many days of matching closes indicate copied data, even if many more days differ.
_MIN_MATCHING_DAYS_FOR_COPY = 5
# Maximum log-price difference between adjacent closes for a series to count as continuous.
_MAX_CONTINUOUS_PRICE_CHANGE = 0.25


def find_reused_symbols(bars: DataFrame) -> DataFrame:
    """Find symbols with both eras in one bar type, with their time ranges and an overlap flag."""
    era_bounds = [
        expr(f"{agg_func}(if({condition}, ts, NULL)) AS {era}_{bound}_ts")
        for era, condition in (
            ("listed", "NOT from_delisted"),
            ("delisted", "from_delisted"),
        )
        for bound, agg_func in (("first", "min"), ("last", "max"))
    ]
    overlap = expr(
        "listed_first_ts <= delisted_last_ts AND delisted_first_ts <= listed_last_ts"
    )
    return (
        _select_stock_bars(bars)
        .groupBy(_SYMBOL_SERIES_KEYS)
        .agg(*era_bounds)
        .dropna()
        .withColumn("spans_overlap", overlap)
    )


def count_era_collisions(bars: DataFrame) -> DataFrame:
    """Return the count, first and last of the timestamps in both eras of each reused symbol."""
    reused_symbols = materialize(find_reused_symbols(bars))
    overlapping_symbols = reused_symbols.filter("spans_overlap").select(
        _SYMBOL_SERIES_KEYS
    )
    collision_stats = (
        lookup_join(
            _select_stock_bars(bars),
            overlapping_symbols,
            _SYMBOL_SERIES_KEYS,
            "left_semi",
        )
        .groupBy(*_SYMBOL_SERIES_KEYS, "ts")
        .agg(expr("min(from_delisted) != max(from_delisted) AS in_both"))
        .filter("in_both")
        .groupBy(_SYMBOL_SERIES_KEYS)
        .agg(
            count("*").alias("shared_instants"),
            F.min("ts").alias("first_shared_ts"),
            F.max("ts").alias("last_shared_ts"),
        )
    )
    collisions = reused_symbols.select(*_SYMBOL_SERIES_KEYS, "spans_overlap").join(
        collision_stats, _SYMBOL_SERIES_KEYS, "left"
    )
    return collisions.fillna(0, ["shared_instants"])


def merge_eras(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return stock bars under their base symbol, and the symbols excluded for overlapping eras."""
    excluded_symbols = materialize(
        find_reused_symbols(bars).filter("spans_overlap").drop("spans_overlap")
    )
    merged = lookup_join(
        _select_stock_bars(bars), excluded_symbols, _SYMBOL_SERIES_KEYS, "left_anti"
    )
    merged = merged.withColumn("ticker", col("symbol"))
    return merged.select(*BAR_COLUMNS, "from_delisted"), excluded_symbols


def company_histories(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Split each reused symbol into one history per ``company``, with one bar per timestamp.

    A bar stays in its source era unless prices show that it belongs to the other. A date range with
    matching closes in both eras is assigned to one company: the only one listed at the time, or
    else the one with the best price continuity. A range present in only one era, while only the
    other era's company was listed, is reassigned if it has better price continuity with that
    company. ``basis`` is one of:

    - ``handed_over``: the bar was reassigned to the other era's company.
    - ``listing``: a holder from the source era was listed that day (the latest, if several were).
    - ``same_era``: no such holder was listed, so the era's nearest holder in time is used.
    - ``unlisted``: no listing covers the era, so it is treated as an unnamed company.

    Bars are deduplicated per company and timestamp, preferring the company's own era and then the
    highest volume.
    """
    stock_bars = _select_stock_bars(bars)
    reuse_flags = stock_bars.groupBy("symbol").agg(
        expr("min(from_delisted) != max(from_delisted) AS reused")
    )
    stock_bars = lookup_join(
        stock_bars,
        reuse_flags.filter("reused").select("symbol"),
        ["symbol"],
        "left_semi",
    )
    stock_bars = stock_bars.withColumn("day", market_day())

    bars_with_owner = lookup_join(
        stock_bars, _resolve_daily_owners(stock_bars, listings), [*_ERA_KEYS, "day"]
    )
    is_own_era = (col("from_delisted") == col("is_delisted")).alias("own_era")
    dedup_priority = struct(
        is_own_era,
        "volume",
        "close",
        "open",
        "high",
        "low",
        "open_interest",
        "ticker",
        "basis",
    )
    company_sql = f"concat_ws('@', symbol || if(is_delisted, '{DELISTED_SUFFIX}', ''), start_date)"
    return (
        bars_with_owner.groupBy("ts", *BAR_TYPE_KEYS, "symbol", *HOLDER_COLUMNS)
        .agg(F.max(dedup_priority).alias("bar"))
        .select("*", "bar.*", expr(company_sql).alias("company"))
        .select(
            "company",
            "symbol",
            *HOLDER_COLUMNS,
            *BAR_TYPE_KEYS,
            "ts",
            *VALUE_COLUMNS,
            "ticker",
            "basis",
        )
    )


def _select_stock_bars(bars: DataFrame) -> DataFrame:
    ticker = col("ticker")
    stock_bars = bars.filter("asset_type = 'stock'")
    return stock_bars.withColumns(
        {"symbol": base_symbol(ticker), "from_delisted": is_delisted(ticker)}
    )


def _resolve_daily_owners(stock_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the holder and ``basis`` for each day of each era."""
    companies = (
        listings.filter("asset_type = 'stock'")
        .groupBy("asset_type", "ticker", "is_delisted", "start_date")
        .agg(F.max("end_date").alias("end_date"), F.max("full_name").alias("full_name"))
    )
    cleaned_bars = stock_bars.withColumn("close", expr("if(close > 0, close, NULL)"))
    daily_closes = cleaned_bars.groupBy("day", *_ERA_KEYS).agg(
        latest_value("close").alias("close")
    )
    holder = struct("start_date", "end_date", "full_name")
    daily_holders = (
        interval_join(
            daily_closes,
            to_listing_intervals(companies),
            ["symbol"],
            col("day"),
            "left",
        )
        .groupBy("day", *_ERA_KEYS, "close")
        .agg(
            F.max(when(col("is_delisted"), holder)).alias("old_holder"),
            F.max(when(~col("is_delisted"), holder)).alias("new_holder"),
        )
    )
    assigned_days = _with_owning_era(
        _flag_copied_days(daily_holders.repartition(*_SYMBOL_SERIES_KEYS))
    )

    def fill_forward_then_backward(col_name: str) -> Column:
        last_non_null = last(col_name, ignorenulls=True)
        symbol_window = Window.partitionBy(*_SYMBOL_SERIES_KEYS)
        return coalesce(
            last_non_null.over(symbol_window.orderBy("day")),
            last_non_null.over(symbol_window.orderBy(desc("day"))),
        )

    owner = when(
        col("is_delisted"), fill_forward_then_backward("old_holder")
    ).otherwise(fill_forward_then_backward("new_holder"))
    basis_sql = """CASE WHEN is_delisted != from_delisted THEN 'handed_over'
                    WHEN if(is_delisted, old_holder, new_holder) IS NOT NULL THEN 'listing'
                    WHEN owner IS NOT NULL THEN 'same_era'
                    ELSE 'unlisted' END AS basis"""
    return assigned_days.withColumn("owner", owner).selectExpr(
        *_ERA_KEYS, "day", basis_sql, "owner.*", "is_delisted"
    )


def _flag_copied_days(daily_closes: DataFrame) -> DataFrame:
    """Flag days where both eras' closes match (``agrees``) and days in a ``copied`` date range."""
    day_window = Window.partitionBy(*_SYMBOL_SERIES_KEYS, "day")
    symbol_window = Window.partitionBy(*_SYMBOL_SERIES_KEYS)
    relative_diff = (
        F.max("close").over(day_window) / F.min("close").over(day_window) - 1
    )
    daily_closes = daily_closes.withColumn(
        "agrees",
        when(
            count("close").over(day_window) == 2, relative_diff <= _SAME_PRICE_TOLERANCE
        ),
    )
    matching_day = when(col("agrees"), col("day"))
    in_matching_range = col("day").between(
        F.min(matching_day).over(symbol_window), F.max(matching_day).over(symbol_window)
    )

    def count_days(condition: str) -> Column:
        return count_if(expr(condition)).over(symbol_window) / 2

    match_count = count_days("agrees")
    is_copy = (match_count > count_days("NOT agrees")) | (
        (match_count >= _MIN_MATCHING_DAYS_FOR_COPY)
        & (match_count > count_days("within AND NOT agrees"))
    )
    return daily_closes.withColumn("within", in_matching_range).withColumn(
        "copied", is_copy & col("within")
    )


def _with_owning_era(daily_closes: DataFrame) -> DataFrame:
    """Add the ``is_delisted`` flag of the company that each day is assigned to.

    Days with an unambiguous owner provide each company's reference prices. The remaining days are
    grouped into runs of continuous prices, and each run is assigned to the company with the closest
    preceding or following reference price.
    """
    unambiguous_owner_sql = """CASE
        WHEN copied THEN if(isnull(old_holder) != isnull(new_holder), isnull(new_holder), NULL)
        WHEN agrees IS NULL AND isnull(if(from_delisted, old_holder, new_holder))
             AND isnotnull(if(from_delisted, new_holder, old_holder)) THEN NULL
        ELSE from_delisted END"""
    daily_closes = daily_closes.withColumns(
        {"plain": expr(unambiguous_owner_sql), "level": log("close")}
    )
    symbol_window = Window.partitionBy(*_SYMBOL_SERIES_KEYS)
    asc_window = symbol_window.orderBy("day", "from_delisted")
    desc_window = symbol_window.orderBy(desc("day"), desc("from_delisted"))

    run_key = expr("struct(plain, if(copied, NULL, from_delisted))")
    abs_log_return = F.abs(col("level") - lag("level").over(asc_window))
    is_run_start = (run_key != lag(run_key).over(asc_window)) | (
        abs_log_return > _MAX_CONTINUOUS_PRICE_CHANGE
    )
    daily_closes = daily_closes.withColumn("breaks", is_run_start).withColumn(
        "run", count_if("breaks").over(asc_window)
    )
    run_window = Window.partitionBy(*_SYMBOL_SERIES_KEYS, "run")
    price_point = expr("nvl2(level, struct(day, level), NULL)")
    run_endpoints = [
        (F.min(price_point).over(run_window)["level"], asc_window),
        (F.max(price_point).over(run_window)["level"], desc_window),
    ]

    def compute_price_gap(delisted: bool) -> Column:
        reference_log_price = last(
            when(col("plain") == delisted, col("level")), ignorenulls=True
        )
        gaps = (
            F.abs(log_price - reference_log_price.over(window))
            for log_price, window in run_endpoints
        )
        return nvl(least(*gaps), lit(_MAX_CONTINUOUS_PRICE_CHANGE))

    owner_sql = f"""CASE WHEN plain IS NOT NULL THEN plain
                     WHEN copied THEN old_gap <= new_gap
                     WHEN old_gap != new_gap
                          AND least(old_gap, new_gap) < {_MAX_CONTINUOUS_PRICE_CHANGE}D
                     THEN old_gap < new_gap
                     ELSE from_delisted END"""
    with_price_gaps = daily_closes.withColumns(
        {"old_gap": compute_price_gap(True), "new_gap": compute_price_gap(False)}
    )
    return with_price_gaps.withColumn("is_delisted", expr(owner_sql))
