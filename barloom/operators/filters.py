"""Selecting bars by type, ticker, date, session and trailing period. None shuffles the bars."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add, lit, make_date, trunc

from barloom import model
from barloom.functions.clock import day_start, in_regular_session, market_day
from barloom.model import BAR_TYPE_KEYS
from barloom.plans.joins import lookup_join


def select_bar_type(
    table: DataFrame,
    asset_type: str | None = None,
    adjustment: str | None = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Keep the rows that equal every level stated."""
    for level, value in model.parse_bar_type_filter(
        asset_type, adjustment, timeframe
    ).items():
        table = table.filter(col(level) == value)
    return table


def normalize_tickers(tickers: str | Iterable[str]) -> list[str]:
    """One ticker or several as a sorted list without repeats or nulls."""
    return [tickers] if isinstance(tickers, str) else sorted(set(tickers) - {None})


def select_tickers(
    table: DataFrame, tickers: str | Iterable[str] | DataFrame | None
) -> DataFrame:
    """Keep the rows of some tickers: ``None`` keeps all and an empty list none.

    Matching is exact, with no wildcards. Pass a large watchlist as a table with a ``ticker``
    column.
    """
    if tickers is None:
        return table
    if isinstance(tickers, DataFrame):
        return lookup_join(
            table, tickers.select("ticker").distinct(), ["ticker"], "left_semi"
        )
    return table.filter(col("ticker").isin(normalize_tickers(tickers)))


def filter_dates(
    bars: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep whole New York days from ``start`` to ``end``, both included and each optional.

    The bounds fold to constant instants, so the filter reaches the Parquet reader.
    """
    if start is not None:
        bars = bars.filter(col("ts") >= day_start(date_literal(start)))
    if end is not None:
        bars = bars.filter(col("ts") < day_start(date_add(date_literal(end), 1)))
    return bars


def filter_hours(
    bars: DataFrame,
    hours: str,
    asset_type: str | None,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Keep ``all`` hours or the ``regular`` session of bars that are of ``asset_type``.

    Raises ``ValueError`` for regular hours unless that is stock, etf or index. Given a calendar of
    ``sessions``, regular hours end at each ``day``'s ``close_ts`` if that is before 16:00.
    """
    model.require_one_of(hours, model.TRADING_HOURS, "hours")
    if hours == "all":
        return bars
    model.require_one_of(
        asset_type, model.SESSION_TYPES, "for regular hours, asset_type"
    )
    bars = bars.filter(in_regular_session())
    if sessions is None:
        return bars
    closes = sessions.groupBy("day").agg(F.min("close_ts")).toDF("_day", "_close_ts")
    # There is one row for each day of the calendar, so this side may be broadcast.
    is_late = (market_day() == col("_day")) & (col("ts") >= col("_close_ts"))
    return bars.join(broadcast(closes), is_late, "left_anti")


def select_session_minute_bars(
    bars: DataFrame, asset_types: Sequence[str]
) -> DataFrame:
    """The one-minute bars of some asset types that lie in the regular session."""
    minutes = select_bar_type(bars, timeframe="1min")
    return minutes.filter(col("asset_type").isin(*asset_types)).filter(
        in_regular_session()
    )


def select_unadjusted_equities(bars: DataFrame) -> DataFrame:
    """The stock and ETF bars as traded, from which adjusted series are derived."""
    equities = bars.filter(col("asset_type").isin(*model.EQUITY_TYPES))
    return select_bar_type(equities, adjustment="UNADJUSTED")


def extract_trailing_periods(
    bars: DataFrame, periods: Sequence[str] = ("day", "week", "month"), letter: str = ""
) -> DataFrame:
    """Cut the vendor's periods out of full histories: one row per bar and ``period`` it lies in.

    Periods end on the day of each bar type's newest bar. A week starts on Monday, a month on its
    first day, and ``full`` holds everything. ``letter`` keeps the tickers with that initial.
    """
    last_day = market_day(F.max("ts"))
    period_start = {
        "full": F.min("ts"),
        "month": day_start(trunc(last_day, "month")),
        "week": day_start(trunc(last_day, "week")),
        "day": day_start(last_day),
    }
    for period in periods:
        model.require_one_of(period, model.PERIODS, "period")
    starts = bars.groupBy(BAR_TYPE_KEYS).agg(
        *(period_start[name].alias(name) for name in set(periods))
    )
    starts = starts.unpivot(BAR_TYPE_KEYS, None, "period", "period_start")
    if letter:
        bars = bars.filter(col("ticker").startswith(letter.upper()))
    # There are a few hundred bar types at most, so this side may be broadcast.
    within = bars.join(broadcast(starts), BAR_TYPE_KEYS).filter("ts >= period_start")
    return within.select("period", *bars.columns)


def date_literal(day: date) -> Column:
    """A day as a constant, whatever the time zones of Python and the session."""
    return make_date(lit(day.year), lit(day.month), lit(day.day))
