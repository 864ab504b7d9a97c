"""Tests for forecasting models: fit quality, holdout accuracy and absence of look-ahead bias."""

import numpy as np
import pandas as pd
import pytest

from barloom.analytics import forecasts, queries
from tests.builders import bars_table, daily, day, returns_table, rows
from tests.compare import assert_same_rows, run_sql

TRAIN_BEFORE = day("2024-05-01")

HELD_OUT_RANGES = """
WITH ranges AS (
    SELECT asset_type, adjustment, ticker, timezone('America/New_York', ts)::DATE AS day,
           max(ln(high / low)) AS actual
    FROM bars WHERE timeframe = '1day' AND high > low AND low > 0 GROUP BY ALL
)
SELECT *, avg(actual) OVER earlier AS baseline FROM ranges
WINDOW earlier AS (PARTITION BY asset_type, adjustment, ticker ORDER BY day
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND day >= '2026-09-01'
"""
HELD_OUT_DIRECTIONS = """
WITH closes AS (
    SELECT ticker, timezone('America/New_York', ts)::DATE AS day,
           last(close ORDER BY ts, close) AS close
    FROM bars
    WHERE (asset_type, adjustment, timeframe) = ('stock', 'adj_splitdiv', '1day') AND close > 0
    GROUP BY ALL
)
SELECT ticker, day, lag(close) OVER by_day / lag(close, 2) OVER by_day - 1 AS previous_return,
       close > lag(close) OVER by_day AS went_up
FROM closes WINDOW by_day AS (PARTITION BY ticker ORDER BY day)
QUALIFY row_number() OVER by_day > 6 AND day >= '2026-09-01'
"""


def garch_path(returns, omega, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and final variance. Parameters may be arrays."""
    variance = np.mean(returns**2)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + value**2 / variance) / 2
        )
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, variance


def simulate_garch(rng, days, omega, alpha, beta):
    variance, returns = omega / (1 - alpha - beta), []
    for shock in rng.normal(size=days):
        returns.append(shock * variance**0.5)
        variance = omega + alpha * returns[-1] ** 2 + beta * variance
    return np.array(returns)


def test_garch_fits_are_no_worse_than_grid_search(spark):
    rng = np.random.default_rng(0)
    histories = {
        "SLOW": simulate_garch(rng, 600, 2e-6, 0.05, 0.94),
        "FAST": simulate_garch(rng, 300, 1e-4, 0.5, 0.1),
        "PLAIN": rng.normal(0, 0.01, 90),
        "TICK": np.insert(rng.normal(0, 0.01, 200), 50, [9, -0.9]),
        "ZERO": np.insert(rng.normal(0, 0.01, 200), 150, [-0.999999, 1e6]),
    }
    ineligible = {"STILL": np.zeros(100), "SHORT": rng.normal(0, 0.01, 89)}
    fits = forecasts.fit_garch_models(
        returns_table(spark, histories | ineligible)
    ).collect()
    assert {fit.ticker for fit in fits} == set(histories)

    level, persistence, share = np.meshgrid(
        np.geomspace(1e-8, 2, 50),
        1 - np.geomspace(1, 0.001, 30),
        np.linspace(0, 1, 25) ** 2,
    )
    for fit in fits:
        returns = histories[fit.ticker]
        assert (
            fit.omega > 0
            and fit.alpha >= 0
            and fit.beta >= 0
            and fit.alpha + fit.beta <= 0.999
        )
        log_likelihood, variance = garch_path(returns, fit.omega, fit.alpha, fit.beta)
        assert fit.log_likelihood == pytest.approx(log_likelihood)
        assert fit.next_volatility == pytest.approx(variance**0.5)
        grid_log_likelihoods, _ = garch_path(
            returns,
            level * np.mean(returns**2),
            persistence * share,
            persistence * (1 - share),
        )
        assert fit.log_likelihood > grid_log_likelihoods.max() - 0.1


def autoregressive(rng, days, ar_coefficient, scale):
    values = rng.normal(0, scale, days)
    for index in range(1, days):
        values[index] += ar_coefficient * values[index - 1]
    return values


def range_bars(log_ranges: dict[str, np.ndarray]) -> list[dict]:
    return [
        {**bar, "high": float(10 * np.exp(np.exp(value - 4)))}
        for ticker, values in log_ranges.items()
        for bar, value in zip(
            daily("2024-01-01", [10] * len(values), ticker=ticker), values
        )
    ]


def squared_log_error(predictions: pd.DataFrame, column: str) -> float:
    return (np.log(predictions[column] / predictions.actual) ** 2).mean()


def test_range_forecasts_on_sample_holdout(spark, large_data_dir):
    scored = queries.volatility_forecast(spark, large_data_dir)
    assert_same_rows(scored.drop("forecast"), run_sql(HELD_OUT_RANGES, large_data_dir))
    result = scored.toPandas()
    assert squared_log_error(result, "forecast") < squared_log_error(result, "baseline")


def test_range_forecasts_beat_baseline_without_lookahead(spark):
    rng = np.random.default_rng(0)
    log_ranges = {f"T{i}": autoregressive(rng, 180, 0.8, 0.3) for i in range(20)}
    invalid_bars = daily("2024-01-01", [None, 0, -1, 5] * 40, ticker="ODD")

    def run_forecast():
        scored = forecasts.forecast_ranges(
            bars_table(spark, range_bars(log_ranges) + invalid_bars), TRAIN_BEFORE
        )
        return scored.toPandas().sort_values(["ticker", "day"], ignore_index=True)

    result = run_forecast()
    assert len(result) == 20 * 59
    assert squared_log_error(result, "forecast") < 0.6 * squared_log_error(
        result, "baseline"
    )
    for values in log_ranges.values():
        values[-1] += 1
    assert run_forecast().forecast.equals(result.forecast)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_direction_forecasts_on_sample_holdout(spark, large_data_dir):
    scored = queries.next_day_direction(spark, large_data_dir)
    assert_same_rows(
        scored.drop("probability"), run_sql(HELD_OUT_DIRECTIONS, large_data_dir)
    )
    result = scored.toPandas()
    reversal_auc = area_under_curve(-result.previous_return, result.went_up)
    assert area_under_curve(result.probability, result.went_up) > reversal_auc - 0.01


@pytest.mark.parametrize("carry", [-0.3, 0.3])
def test_direction_model_learns_autocorrelation_without_lookahead(spark, carry):
    rng = np.random.default_rng(0)
    returns = {f"T{i}": autoregressive(rng, 180, carry, 0.02) for i in range(30)}
    returns["T0"][20] = 1e6

    def score():
        scored = forecasts.predict_direction_probabilities(
            returns_table(spark, returns), TRAIN_BEFORE
        )
        return scored.toPandas().sort_values(["ticker", "day"], ignore_index=True)

    result = score()
    optimal_auc = area_under_curve(carry * result.previous_return, result.went_up)
    assert (
        area_under_curve(result.probability, result.went_up) > optimal_auc - 0.01 > 0.55
    )
    for values in returns.values():
        values[-1] *= -1
    assert score().probability.equals(result.probability)


def test_models_fall_back_to_baseline_without_training_data(spark):
    early_cutoff = day("2020-01-01")
    directions = forecasts.predict_direction_probabilities(
        returns_table(spark, {"A": [0.01] * 7}), early_cutoff
    )
    assert rows(directions, "probability") == [0.5, 0.5]
    ranges = forecasts.forecast_ranges(
        bars_table(spark, range_bars({"A": np.zeros(21)})), early_cutoff
    )
    [(forecast, baseline)] = rows(ranges, "forecast", "baseline")
    assert forecast == baseline > 0
