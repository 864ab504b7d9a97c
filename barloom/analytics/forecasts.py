"""Next-day forecasting models for volatility, trading range and return direction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    lag,
    lit,
    log,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    tanh,
)

from barloom.analytics import _garch
from barloom.functions.clock import market_day
from barloom.plans.scratch import materialize
from barloom.plans.session import spread
from barloom.plans.shipping import register_pickle_by_value
from barloom.plans.windows import daily_ticker_window

register_pickle_by_value(_garch)

_BASELINE_DAYS = 20
_RANGE_HORIZONS = (1, 5, 20, 60)
_RETURN_LAGS = 5
# Scale of the tanh applied to daily returns, so a bad tick has no more influence than a large move.
_LARGE_MOVE = 0.04
# Round coefficients to remove floating-point noise that depends on task completion order.
_COEFFICIENT_DIGITS = 5


def fit_garch_models(returns: DataFrame, min_returns: int = 90) -> DataFrame:
    """Fit GARCH(1,1) to each ticker and forecast its next-day volatility.

    A ticker has at most one return per calendar day, so its history is safe to collect in one row.
    """
    sorted_returns = sort_array(collect_list(struct("day", "daily_return")))[
        "daily_return"
    ]
    histories = (
        returns.groupBy("ticker")
        .agg(
            sorted_returns.alias("history"),
            count("*").alias("returns"),
            expr("any(daily_return != 0) AS moves"),
        )
        .where((col("returns") >= min_returns) & col("moves"))
    )
    fit_udf = pandas_udf(
        _garch.fit_all, ", ".join(f"{name} double" for name in _garch.RESULT_COLUMNS)
    )
    fitted = spread(histories, "ticker").withColumn("fit", fit_udf("history"))
    return fitted.select("ticker", "returns", "fit.*")


def forecast_ranges(bars: DataFrame, train_before: date) -> DataFrame:
    """Forecast each daily series' ``ln(high / low)`` for every day on or after ``train_before``.

    A pooled regression predicts the log of the range from its trailing daily, weekly, monthly and
    quarterly means, following the HAR model of Corsi (2009). ``baseline`` is the 20-day simple
    moving average, which is also the fallback forecast when there is no training data.
    """
    keys = ["asset_type", "adjustment", "ticker"]
    ranges = (
        bars.where("timeframe = '1day' AND high > low AND low > 0")
        .groupBy(*keys, market_day().alias("day"))
        .agg(expr("max(ln(high / low)) AS actual"))
        .withColumn("label", log("actual"))
    )
    window = daily_ticker_window(*keys)
    features = {
        f"mean_{days}": avg("label").over(_last(window, days))
        for days in _RANGE_HORIZONS
    }
    baseline = avg("actual").over(_last(window, _BASELINE_DAYS))
    features_df = ranges.withColumns(
        {**features, "baseline": baseline, "number": row_number().over(window)}
    )
    examples = materialize(features_df.where(col("number") > _BASELINE_DAYS))

    regression = LinearRegression(solver="normal", regParam=1e-4)
    log_forecast = _fit_linear_predictor(
        regression, examples.where(col("day") < train_before), list(features)
    )
    forecast = coalesce(exp(log_forecast), "baseline")
    test_df = examples.where(col("day") >= train_before)
    return test_df.select(
        *keys, "day", "actual", "baseline", forecast.alias("forecast")
    )


def predict_direction_probabilities(
    returns: DataFrame, train_before: date
) -> DataFrame:
    """Predict the ``probability`` of a positive return per stock and day from ``train_before`` on.

    A pooled logistic regression uses the previous return and the mean of the last five as features.
    The probability defaults to 0.5 when there is no training data.
    """
    window = daily_ticker_window("ticker")
    scaled_return = tanh(col("daily_return") / _LARGE_MOVE)
    features = {
        "last_move": lag("move").over(window),
        "recent_moves": avg("move").over(_last(window, _RETURN_LAGS)),
    }
    features_df = returns.withColumn("move", scaled_return).withColumns(
        {
            **features,
            "previous_return": lag("daily_return").over(window),
            "label": expr("double(daily_return > 0)"),
            "number": row_number().over(window),
        }
    )
    examples = materialize(features_df.where(col("number") > _RETURN_LAGS))

    classifier = LogisticRegression(family="binomial", regParam=1e-3)
    log_odds = _fit_linear_predictor(
        classifier, examples.where(col("day") < train_before), list(features)
    )
    probability = coalesce(1 / (1 + exp(-log_odds)), lit(0.5))
    return examples.where(col("day") >= train_before).select(
        "ticker",
        "day",
        "previous_return",
        expr("label = 1 AS went_up"),
        probability.alias("probability"),
    )


def _last(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of the previous ``num_rows`` rows, excluding the current to avoid leakage."""
    return window.rowsBetween(-num_rows, -1)


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: list[str],
) -> Column:
    """Fit a linear model of ``label`` and return its score, or null if the labels do not vary."""
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return lit(None).cast("double")
    model = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    score = lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for name, coefficient in zip(feature_cols, model.coefficients):
        score += col(name) * round(float(coefficient), _COEFFICIENT_DIGITS)
    return score
