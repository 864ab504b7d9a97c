"""Process a batch of read requests with a single scan of the bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    unix_date,
)

from barloom.functions.aggregates import merged_span, span
from barloom.functions.clock import in_regular_session, market_day
from barloom.model import (
    BAR_TYPE_KEYS,
    SERIES_KEYS,
    SESSION_TYPES,
    SPAN_COLUMNS,
    TICKER_FIRST_KEYS,
)
from barloom.plans.scratch import materialize

_SERIES_HOURS_KEYS = [*TICKER_FIRST_KEYS, "hours"]
_REQUEST_FILTER_COLUMNS = [*BAR_TYPE_KEYS, "tickers", "start_date", "end_date", "hours"]
_UNBOUNDED_END_DAY = 2**31 - 1


def summarise_reads(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the series count, bar count, and first and last timestamps matching each request.

    A regular-hours request that does not specify an asset type with a regular session gets
    ``status`` no_session and null results; all others are ok. Requests with identical filters are
    evaluated only once.
    """
    has_session = coalesce(col("asset_type").isin(*SESSION_TYPES), lit(False))
    requests = requests.withColumns(
        {
            "is_ok": has_session | (col("hours") != "regular"),
            "question": struct(*_REQUEST_FILTER_COLUMNS),
        }
    )
    min_request_id = F.min("request_id").alias("request_id")
    unique_requests = requests.filter("is_ok").groupBy("question").agg(min_request_id)
    spans = _compute_request_spans(
        unique_requests.select("request_id", "question.*"), bars
    )
    results = unique_requests.join(spans, "request_id").drop("request_id")
    return requests.join(results, "question", "left").selectExpr(
        "request_id",
        "if(is_ok, 'ok', 'no_session') AS status",
        "if(is_ok, coalesce(series, 0), NULL) AS series",
        "if(is_ok, coalesce(rows, 0), NULL) AS rows",
        "first_ts",
        "last_ts",
    )


def explode_requested_tickers(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct non-null ``ticker``."""
    return requests.withColumn(
        "ticker", explode(array_distinct(array_compact("tickers")))
    )


def _compute_request_spans(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the ``series`` count and combined span for each request that matches any bars.

    Bars are aggregated into daily running totals. A date range has one cutoff before its first day
    and one after its last, so it needs two lookups per series regardless of its length.
    """
    daily_spans = materialize(_compute_daily_spans(bars))
    request_series = materialize(
        _match_requests_to_series(requests, daily_spans.select(SERIES_KEYS).distinct())
    )
    cutoffs = request_series.selectExpr(
        *_SERIES_HOURS_KEYS, "explode(array(start_cut, end_cut)) AS cut"
    ).distinct()
    totals = materialize(_get_totals_at_cutoffs(cutoffs, daily_spans))
    start_totals = totals.selectExpr(
        *_SERIES_HOURS_KEYS, "cut AS start_cut", "totals AS at_start"
    )
    end_totals = totals.selectExpr(
        *_SERIES_HOURS_KEYS, "cut AS end_cut", "totals AS at_end"
    )
    return (
        request_series.join(start_totals, [*_SERIES_HOURS_KEYS, "start_cut"])
        .join(end_totals, [*_SERIES_HOURS_KEYS, "end_cut"])
        .selectExpr(
            "request_id",
            "at_end.rows_before - at_start.rows_before AS rows",
            "at_start.first_after AS first_ts",
            "at_end.last_before AS last_ts",
        )
        .filter("rows > 0")
        .groupBy("request_id")
        .agg(count("*").alias("series"), *merged_span())
    )


def _compute_daily_spans(bars: DataFrame) -> DataFrame:
    """Compute spans per series and day, for both ``all`` and ``regular`` trading hours."""
    epoch_day = unix_date(market_day()).alias("cut")
    session_spans = bars.groupBy(
        *SERIES_KEYS, epoch_day, in_regular_session().alias("regular")
    ).agg(*span())
    hours = expr("explode(if(regular, array('all', 'regular'), array('all')))")
    return session_spans.withColumn("hours", hours).drop("regular")


def _match_requests_to_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Equi-join requests to series by exploding each series into all 16 key/wildcard combinations."""
    for key in SERIES_KEYS:
        series = series.withColumn(f"asked_{key}", expr(f"explode(array({key}, NULL))"))
    request_filters = requests.selectExpr(
        "request_id",
        "if(hours = 'regular', hours, 'all') AS hours",
        f"coalesce(unix_date(start_date), -{_UNBOUNDED_END_DAY}) AS start_cut",
        f"coalesce(unix_date(end_date) + 1, {_UNBOUNDED_END_DAY}) AS end_cut",
        *(f"{key} AS wanted_{key}" for key in BAR_TYPE_KEYS),
        "explode(coalesce(array_distinct(array_compact(tickers)), array(NULL))) AS wanted_ticker",
    )
    join_condition = expr(
        " AND ".join(f"wanted_{key} <=> asked_{key}" for key in SERIES_KEYS)
    )
    return request_filters.join(series, join_condition).select(
        "request_id", *_SERIES_HOURS_KEYS, "start_cut", "end_cut"
    )


def _get_totals_at_cutoffs(cutoffs: DataFrame, daily_spans: DataFrame) -> DataFrame:
    """Return the bar count before day ``cut`` starts, and the nearest timestamp on either side."""
    timeline = daily_spans.unionByName(cutoffs, allowMissingColumns=True)
    series_window = Window.partitionBy(*_SERIES_HOURS_KEYS)
    asc_window = series_window.orderBy("cut", asc_nulls_first("rows"))
    desc_window = series_window.orderBy(desc("cut"))
    totals = struct(
        coalesce(F.sum("rows").over(asc_window), lit(0)).alias("rows_before"),
        F.max("last_ts").over(asc_window).alias("last_before"),
        F.min("first_ts").over(desc_window).alias("first_after"),
    )
    return (
        timeline.withColumn("totals", totals).filter("rows IS NULL").drop(*SPAN_COLUMNS)
    )
