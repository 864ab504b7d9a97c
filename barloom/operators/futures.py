"""Continuous futures, term structure and roll dates, derived from individual contract bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    first,
    lag,
    lead,
    lit,
    log,
    max_by,
    months_between,
    product,
    row_number,
    struct,
    try_divide,
)

from barloom.functions.clock import market_day
from barloom.functions.symbols import contract_root, delivery_month, is_contract
from barloom.model import BAR_COLUMNS, PRICE_COLUMNS
from barloom.operators.adjust import build_back_adjustment_intervals
from barloom.operators.closes import get_daily_closes
from barloom.operators.filters import select_bar_type
from barloom.plans.joins import interval_join, lookup_join
from barloom.plans.scratch import materialize

_CONTINUOUS_SERIES_KEYS = ["ticker", "timeframe"]


def build_roll_schedule(contract_dates: DataFrame) -> DataFrame:
    """Return the active date range of each ``contract`` per root, and the ``outgoing`` contract.

    Rows with nulls are dropped. If several contracts share a date, the name that sorts last is kept.
    """
    root_window = Window.partitionBy("root").orderBy("date")
    rolls = (
        contract_dates.dropna()
        .groupBy("root", "date")
        .agg(F.max("contract").alias("contract"))
    )
    return rolls.select(
        "root",
        "contract",
        lag("contract").over(root_window).alias("outgoing"),
        col("date").alias("valid_from"),
        date_sub(lead("date").over(root_window), 1).alias("valid_to"),
    )


def stitched(bars: DataFrame, contract_dates: DataFrame) -> DataFrame:
    """Build ``contin_UNadj`` series from the bars of each root's active ``contract`` on each day."""
    return _stitch(
        _select_contract_bars(bars), build_roll_schedule(contract_dates), "contin_UNadj"
    )


def ratio_adjusted(bars: DataFrame, contract_dates: DataFrame) -> DataFrame:
    """Build ``contin_adj_ratio`` series, scaled to remove roll gaps from percentage returns.

    Each roll multiplies all earlier prices by the ratio of the new close to the old, taken at the
    last timestamp before the roll when both were positive. Without one, no adjustment is applied.
    """
    contract_bars = _select_contract_bars(bars)
    schedule = materialize(build_roll_schedule(contract_dates))
    series = _with_ratio_adjustment(
        _stitch(contract_bars, schedule, "contin_adj_ratio"), contract_bars, schedule
    )
    adjusted_prices = {
        name: expr(f"{name} * coalesce(scale, 1)") for name in PRICE_COLUMNS
    }
    return series.withColumns(adjusted_prices).drop("scale")


def difference_adjusted(bars: DataFrame, contract_dates: DataFrame) -> DataFrame:
    """Build ``contin_adj_absolute`` series, shifted to remove roll gaps in price points.

    Each roll adds the new close minus the old to all earlier prices, which may become negative. The
    closes come from the last timestamp before the roll when both contracts traded. Without one, no
    adjustment is applied.
    """
    contract_bars = _select_contract_bars(bars)
    schedule = materialize(build_roll_schedule(contract_dates))
    series = _with_difference_adjustment(
        _stitch(contract_bars, schedule, "contin_adj_absolute"), contract_bars, schedule
    )
    adjusted_prices = {
        name: expr(f"{name} + coalesce(shift, 0)") for name in PRICE_COLUMNS
    }
    return series.withColumns(adjusted_prices).drop("shift")


def build_continuous_closes(bars: DataFrame, contract_dates: DataFrame) -> DataFrame:
    """Return ``close`` and ``contract`` for all three continuous series, stitching only once."""
    contract_bars = _select_contract_bars(bars)
    schedule = materialize(build_roll_schedule(contract_dates))
    series = _with_ratio_adjustment(
        _stitch(contract_bars, schedule, "contin_UNadj"), contract_bars, schedule
    )
    closes_sql = """stack(3,
        'contin_UNadj', close,
        'contin_adj_ratio', close * coalesce(scale, 1),
        'contin_adj_absolute', close + coalesce(shift, 0)) AS (adjustment, close)"""
    series = _with_difference_adjustment(series, contract_bars, schedule)
    return series.selectExpr(*_CONTINUOUS_SERIES_KEYS, "ts", "contract", closes_sql)


def find_skipped_rolls(bars: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return ``root``, ``valid_from`` and ``timeframe`` for each roll ``ratio_adjusted`` skips.

    A roll is reported for a timeframe if either contract has bars in it, but there is no timestamp
    before the roll when both have a positive close.
    """
    contract_bars = _select_contract_bars(bars)
    adjusted_rolls = _get_closes_at_rolls(contract_bars.filter("close > 0"), schedule)
    traded_legs = _get_roll_legs(schedule).join(
        contract_bars.select("contract", "timeframe").distinct(), "contract"
    )
    roll_keys = ["ticker", "day", "timeframe"]
    return (
        traded_legs.select(roll_keys)
        .subtract(adjusted_rolls.select(roll_keys))
        .toDF("root", "valid_from", "timeframe")
    )


def compute_term_structure(bars: DataFrame) -> DataFrame:
    """Rank contracts by delivery per root and day, with spread and carry to the front contract.

    ``carry`` is ``log(close / front_close)`` divided by the years between the two deliveries.
    """
    closes = _with_delivery(
        get_daily_closes(_select_daily_contract_bars(bars), ["contract"])
    )
    curve_window = Window.partitionBy("root", "day").orderBy("delivery")
    front_close = first("close").over(curve_window)
    months_from_front = months_between("delivery", first("delivery").over(curve_window))
    return closes.select(
        "root",
        "day",
        "contract",
        "delivery",
        row_number().over(curve_window).alias("position"),
        "close",
        (col("close") - front_close).alias("spread"),
        try_divide(log(col("close") / front_close) * 12, months_from_front).alias(
            "carry"
        ),
    )


def detect_rolls_by_open_interest(
    bars: DataFrame, contract_dates: DataFrame
) -> DataFrame:
    """Find the days a later contract first leads in open interest, joined to vendor roll dates."""
    open_interest_bars = _select_daily_contract_bars(bars).filter("open_interest > 0")
    daily_leaders = (
        _with_delivery(open_interest_bars)
        .groupBy(market_day().alias("day"), "root")
        .agg(
            F.min(struct(-col("open_interest"), "delivery", "contract")).alias("leader")
        )
    )
    root_window = Window.partitionBy("root").orderBy("day")
    rolls = (
        daily_leaders.withColumn(
            "contract", max_by("leader.contract", "leader.delivery").over(root_window)
        )
        .withColumn("previous_contract", lag("contract").over(root_window))
        .filter("contract IS DISTINCT FROM previous_contract")
    )
    vendor_rolls = contract_dates.groupBy("root", "contract").agg(
        F.min("date").alias("vendor_date")
    )
    return rolls.join(vendor_rolls, ["root", "contract"], "left").select(
        "root", "day", "contract", "previous_contract", "vendor_date"
    )


def _select_contract_bars(bars: DataFrame) -> DataFrame:
    return select_bar_type(bars, "futures", "UNADJUSTED").withColumnRenamed(
        "ticker", "contract"
    )


def _select_daily_contract_bars(bars: DataFrame) -> DataFrame:
    return (
        _select_contract_bars(bars)
        .filter("timeframe = '1day'")
        .filter(is_contract(col("contract")))
    )


def _with_delivery(df: DataFrame) -> DataFrame:
    contract = col("contract")
    return df.withColumns(
        {"root": contract_root(contract), "delivery": delivery_month(contract)}
    )


def _stitch(
    contract_bars: DataFrame, schedule: DataFrame, adjustment: str
) -> DataFrame:
    active_bars = interval_join(
        contract_bars, schedule.drop("outgoing"), ["contract"], market_day()
    )
    continuous_bars = active_bars.withColumns(
        {"ticker": col("root"), "adjustment": lit(adjustment)}
    )
    return continuous_bars.select(*BAR_COLUMNS, "contract")


def _get_roll_legs(schedule: DataFrame) -> DataFrame:
    """Return an outgoing and an incoming row for each roll that changes the contract."""
    return schedule.filter("outgoing != contract").selectExpr(
        "root AS ticker",
        "valid_from AS day",
        "stack(2, outgoing, true, contract, false) AS (contract, is_old)",
    )


def _with_ratio_adjustment(
    series: DataFrame, contract_bars: DataFrame, schedule: DataFrame
) -> DataFrame:
    roll_closes = _get_closes_at_rolls(contract_bars.filter("close > 0"), schedule)
    intervals = build_back_adjustment_intervals(
        roll_closes, _CONTINUOUS_SERIES_KEYS, {"scale": product(expr("new / old"))}
    )
    return interval_join(
        series, intervals, _CONTINUOUS_SERIES_KEYS, market_day(), "left"
    )


def _with_difference_adjustment(
    series: DataFrame, contract_bars: DataFrame, schedule: DataFrame
) -> DataFrame:
    roll_closes = _get_closes_at_rolls(contract_bars, schedule)
    intervals = build_back_adjustment_intervals(
        roll_closes, _CONTINUOUS_SERIES_KEYS, {"shift": expr("sum(new - old)")}
    )
    return interval_join(
        series, intervals, _CONTINUOUS_SERIES_KEYS, market_day(), "left"
    )


def _get_closes_at_rolls(contract_bars: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the last simultaneous ``old`` and ``new`` closes before each roll, per timeframe."""
    return (
        lookup_join(
            contract_bars,
            _get_roll_legs(schedule),
            ["contract"],
            where=market_day() < col("day"),
        )
        .groupBy(*_CONTINUOUS_SERIES_KEYS, "day", "ts")
        .agg(
            expr("max(if(is_old, close, NULL)) AS old"),
            expr("max(if(is_old, NULL, close)) AS new"),
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .groupBy(*_CONTINUOUS_SERIES_KEYS, "day")
        .agg(*(max_by(name, "ts").alias(name) for name in ("old", "new")))
    )
