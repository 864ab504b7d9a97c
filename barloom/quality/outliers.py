"""Bad tick detection using price spike checks and per-series anomaly scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lag,
    log,
    sort_array,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from barloom.functions.clock import market_day
from barloom.model import BAR_COLUMNS, BAR_TYPE_KEYS, SERIES_KEYS
from barloom.operators.closes import get_closes_by_timestamp
from barloom.plans.blocks import with_lag_and_lead
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize, written
from barloom.plans.windows import ticker_window
from barloom.quality.audits import FAULTS


def _relative_change(end: str, start: str) -> str:
    """Build SQL for a relative change that approximates the log return for prices of any sign."""
    return f"try_divide(2 * ({end} - {start}), abs({end}) + abs({start}))"


# Clamp the close between its neighbours. A lasting level shift, such as a split, is unaffected.
_CLAMPED_CLOSE = """if(previous_close IS NULL OR next_close IS NULL, NULL,
    least(greatest(close, least(previous_close, next_close)),
          greatest(previous_close, next_close)))"""

_PRICE_FEATURES = {
    "spike": _relative_change("close", _CLAMPED_CLOSE),
    "body": _relative_change("close", "open"),
    "upper_wick": _relative_change("high", "greatest(open, close)"),
    "lower_wick": _relative_change("least(open, close)", "low"),
}
_FEATURES = {**_PRICE_FEATURES, "traded": "asinh(volume)"}
# Ratio of the standard deviation to the geometric mean of |X| for a zero-mean normal variable X.
_DEVIATION_PER_GEOMETRIC_MEAN = 1.887
# Weight of the bar type prior, expressed as an equivalent number of bars.
_PRIOR_BARS = 20
_MIN_SCALE = 1e-6


def detect_spikes(
    bars: DataFrame, threshold: float = 0.1, radius: int = 5
) -> DataFrame:
    """Find intraday closes that deviate from their neighbours' median by more than ``threshold``.

    Neighbours are up to ``radius`` closes on either side within the day; at least four are needed.
    """
    closes = get_closes_by_timestamp(bars.filter("timeframe != '1day'")).withColumn(
        "day", market_day()
    )
    intraday_window = ticker_window(*SERIES_KEYS, "day").orderBy("ts")
    neighbours = [
        lag("close", offset).over(intraday_window)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    # Sort descending so that nulls from offsets outside the day come last.
    closes_with_neighbours = closes.withColumns(
        {
            "around": sort_array(array(*neighbours), asc=False),
            "found": count("*").over(intraday_window.rowsBetween(-radius, radius)) - 1,
        }
    )
    median_sql = "(get(around, (found - 1) div 2) + get(around, found div 2)) / 2 AS neighbour_median"
    return (
        closes_with_neighbours.filter("found >= 4")
        .selectExpr(*SERIES_KEYS, "ts", "close", median_sql)
        .withColumn("deviation", expr("close / neighbour_median - 1"))
        .filter(F.abs("deviation") > threshold)
    )


def compute_anomaly_scores(bars: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Score each bar by its distance from the series baseline.

    The features are the close's deviation from its neighbours, the candle body, both wicks and the
    volume. Feature scales are estimated per series in log space to limit the influence of outliers.
    Estimates for short series are shrunk towards the average for their bar type.

    ``score`` is the Euclidean norm of the standardised feature vector, ``main_feature`` is its
    largest component, and ``is_anomaly`` flags scores above ``threshold``. An anomaly with
    ``breaks_rule`` false is one that the rule-based quality audit misses.
    """
    neighbours = with_lag_and_lead(get_closes_by_timestamp(bars), "close").drop(
        "close", "block"
    )
    features = bars.join(neighbours, ["ts", *SERIES_KEYS], "left").selectExpr(
        *BAR_COLUMNS, *(f"{formula} AS {name}" for name, formula in _FEATURES.items())
    )
    features = written(features)
    deviations = {
        **{name: name for name in _PRICE_FEATURES},
        "traded": "traded - traded_centre",
    }
    feature_scores = {
        name: expr(
            f"coalesce(abs({deviation}) / greatest({name}_scale, {_MIN_SCALE}), 0)"
        )
        for name, deviation in deviations.items()
    }
    max_score = greatest(*_FEATURES)
    main_feature = coalesce(*(when(col(name) == max_score, name) for name in _FEATURES))
    return (
        lookup_join(features, _compute_baseline_stats(features), SERIES_KEYS, "left")
        .withColumns(feature_scores)
        .withColumn(
            "score", sqrt(expr(" + ".join(f"{name} * {name}" for name in _FEATURES)))
        )
        .select(
            *BAR_COLUMNS,
            "score",
            main_feature.alias("main_feature"),
            (col("score") > threshold).alias("is_anomaly"),
            expr(f"coalesce({' OR '.join(FAULTS.values())}, false)").alias(
                "breaks_rule"
            ),
        )
    )


def _compute_baseline_stats(features: DataFrame) -> DataFrame:
    """Compute ``<feature>_scale`` and ``traded_centre`` per series using map-side aggregation."""
    spreads = {name: avg(log(F.abs(name))) for name in _PRICE_FEATURES}
    spreads["traded"] = var_pop("traded")
    series_stats = features.groupBy(SERIES_KEYS).agg(
        avg("traded").alias("traded_centre"),
        *(spread.alias(name) for name, spread in spreads.items()),
        *(count_if(col(name) != 0).alias(f"{name}_bars") for name in _FEATURES),
    )
    series_stats = materialize(series_stats)
    priors = series_stats.groupBy(BAR_TYPE_KEYS).agg(
        *(avg(name).alias(f"typical_{name}") for name in _FEATURES)
    )

    def shrink_to_prior(name: str) -> Column:
        bar_count = col(f"{name}_bars")
        series_term = zeroifnull(name) * bar_count
        prior_term = col(f"typical_{name}") * _PRIOR_BARS
        return (series_term + prior_term) / (bar_count + _PRIOR_BARS)

    # There are at most a few hundred bar types, so the priors are safe to broadcast.
    return series_stats.join(broadcast(priors), BAR_TYPE_KEYS).select(
        *SERIES_KEYS,
        "traded_centre",
        sqrt(shrink_to_prior("traded")).alias("traded_scale"),
        *(
            (exp(shrink_to_prior(name)) * _DEVIATION_PER_GEOMETRIC_MEAN).alias(
                f"{name}_scale"
            )
            for name in _PRICE_FEATURES
        ),
    )
