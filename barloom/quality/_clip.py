"""Executor-side sigma clipping, using each series' tail values and summary statistics of its core."""

import math

import numpy as np
import pandas as pd

RESULT_SCHEMA = "kept bigint, removals int, mean double, std double, low double, high double, settled boolean"


def clip_summaries(summaries: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip each series as far as its summary row allows."""
    columns = [field.split()[0] for field in RESULT_SCHEMA.split(",")]
    return pd.DataFrame([_clip(row) for row in summaries.itertuples()], columns=columns)


def _clip(summary) -> tuple:
    """Clip until convergence or a bound falls inside the core, whose raw values are unavailable."""
    tails = np.sort(summary.tails)
    sizes, means = summary.core_sizes_and_means.reshape(-1, 2).T
    low = summary.low
    high = summary.high
    iterations = summary.removals
    while True:
        count = summary.core_size + len(tails)
        mean = (sizes @ means + tails.sum()) / count
        core_sum_squares = summary.core_squares + sizes @ np.square(means - mean)
        std = math.sqrt(
            (core_sum_squares + np.square(tails - mean).sum()) / (count - 1)
        )
        min_value = tails.min(initial=summary.core_min)
        max_value = tails.max(initial=summary.core_max)
        threshold = summary.deviations * std
        if (
            min_value == max_value
            or not max(mean - min_value, max_value - mean) > threshold
        ):
            return count, iterations, mean, std, low, high, True

        iterations += 1
        # Move the bound strictly past the extreme value so that rounding error cannot retain it.
        if mean - min_value > threshold:
            low = max(mean - threshold, math.nextafter(min_value, math.inf))
        if max_value - mean > threshold:
            high = min(mean + threshold, math.nextafter(max_value, -math.inf))
        if summary.core_min < low or summary.core_max > high:
            return count, iterations, mean, std, low, high, False
        tails = tails[(tails >= low) & (tails <= high)]
