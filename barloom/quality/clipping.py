"""Per-series bar return statistics, computed with iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from barloom.model import SERIES_KEYS, TICKER_FIRST_KEYS
from barloom.operators.closes import compute_bar_returns
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import materialize
from barloom.plans.shipping import register_pickle_by_value
from barloom.quality import _clip

register_pickle_by_value(_clip)

_ITERATION_STATE_COLUMNS = [*TICKER_FIRST_KEYS, "returns", "removals", "low", "high"]


def compute_sigma_clipped_stats(
    bars: DataFrame, num_sigmas: float = 4.0, min_returns: int = 30, tail: int = 512
) -> DataFrame:
    """Compute return statistics, iteratively dropping outliers beyond ``num_sigmas`` from the mean.

    Clipping only removes extreme values, so each block of a series is reduced to its ``tail``
    lowest and highest returns plus the moments of the remainder (the core). Iterations run on this
    summary to avoid rescanning the data. If a clipping bound falls inside a core, only that series
    is summarised again within its current bounds, so the result is exact for any ``tail``.
    """
    initial_summaries = _summarise_returns(
        compute_bar_returns(bars), TICKER_FIRST_KEYS, tail
    ).selectExpr(
        "*",
        "core_size + size(tails) AS returns",
        "0 AS removals",
        "double('-inf') AS low",
        "double('inf') AS high",
    )
    passes = [
        _apply_sigma_clipping(
            initial_summaries.where(col("returns") >= min_returns), num_sigmas
        )
    ]
    while not (
        unconverged := passes[-1].where("NOT settled").select(_ITERATION_STATE_COLUMNS)
    ).isEmpty():
        returns = compute_bar_returns(
            lookup_join(bars, unconverged.select(SERIES_KEYS), SERIES_KEYS, "left_semi")
        )
        in_bounds = lookup_join(returns, unconverged, SERIES_KEYS).where(
            "bar_return BETWEEN low AND high"
        )
        passes.append(
            _apply_sigma_clipping(
                _summarise_returns(in_bounds, _ITERATION_STATE_COLUMNS, tail),
                num_sigmas,
            )
        )
    converged = reduce(DataFrame.unionByName, passes).where("settled")
    return converged.selectExpr(
        *SERIES_KEYS, "returns", "kept", "removals AS rounds", "mean", "std"
    )


def _summarise_returns(returns: DataFrame, keys: list[str], tail: int) -> DataFrame:
    """Summarise each series as its blocks' ``tails`` plus their cores' size, moments and range."""
    blocks = (
        returns.groupBy(*keys, "block")
        .agg(sort_array(collect_list("bar_return")).alias("sorted"))
        .withColumn("n", expr(f"greatest(size(sorted) - {2 * tail}, 0)"))
        .withColumn("core", expr(f"slice(sorted, {tail + 1}, n)"))
        .withColumn(
            "mean",
            expr("aggregate(core, 0D, (total, x) -> total + x) / greatest(n, 1)"),
        )
    )
    tails_sql = f"slice(sorted, 1, {tail}) || slice(sorted, {tail + 1} + n, {tail})"
    return blocks.groupBy(keys).agg(
        expr(f"flatten(collect_list({tails_sql})) AS tails"),
        expr("sum(n) AS core_size"),
        expr("flatten(collect_list(array(n, mean))) AS core_sizes_and_means"),
        expr(
            "sum(aggregate(core, 0D, (total, x) -> total + pow(x - mean, 2))) AS core_squares"
        ),
        expr("coalesce(min(get(core, 0)), double('inf')) AS core_min"),
        expr("coalesce(max(get(core, n - 1)), double('-inf')) AS core_max"),
    )


def _apply_sigma_clipping(summaries: DataFrame, num_sigmas: float) -> DataFrame:
    clip_udf = pandas_udf(_clip.clip_summaries, _clip.RESULT_SCHEMA)
    fields = [name for name in summaries.columns if name not in SERIES_KEYS]
    result = clip_udf(struct(*fields, lit(num_sigmas).alias("deviations")))
    return materialize(
        summaries.withColumn("result", result).select(
            *SERIES_KEYS, "returns", "result.*"
        )
    )
