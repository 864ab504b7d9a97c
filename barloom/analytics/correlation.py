"""Correlations between stock returns within each calendar year.

Each ticker-year is a vector of at most 366 returns. Tickers are hash-partitioned into blocks of
bounded size, and a task processes one tile (a pair of blocks) with a few matrix products. It emits
only the requested results, such as each ticker's top peers, so the full table of pairs is never
materialised or shuffled. Finding highly correlated pairs needs few tiles: locality-sensitive
hashing (LSH) generates most candidates in subquadratic time.

Correlation is the Pearson coefficient over a pair's common days. It is defined only if there are
at least ``least_days`` common days and neither series is constant over them.
"""

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dayofyear,
    expr,
    greatest,
    least,
    pandas_udf,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    year,
)

from barloom.analytics import _matrices
from barloom.plans.components import connected_components
from barloom.plans.joins import lookup_join
from barloom.plans.ranks import top_n_per_group
from barloom.plans.scratch import materialize, written
from barloom.plans.shipping import register_pickle_by_value

register_pickle_by_value(_matrices)

MIN_DAYS = 60
BLOCK_TICKERS = 2048
RECALL = 0.95
BUCKET_KEYS = ["year", "key"]

# A part of the year is covered if it has at least this fraction of the ticker's max days per part.
_MIN_PART_COVERAGE = 0.6
_PAIR_SCHEMA = "year int, ticker string, peer string, correlation double, days bigint"


def find_top_peers(
    returns: DataFrame,
    top_n: int = 5,
    least_days: int = MIN_DAYS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Return the ``top_n`` most correlated peers per ticker and year, using an exact search."""
    candidates = _apply_per_tile(
        build_year_vectors(returns, least_days),
        block_tickers,
        lambda tile: _matrices.find_tile_top_peers(tile, least_days, top_n),
        _PAIR_SCHEMA,
    )
    sort_order = [F.round("correlation", _matrices.RANKING_DIGITS).desc(), col("peer")]
    ranked = top_n_per_group(candidates, ["year", "ticker"], sort_order, top_n)
    return ranked.select("year", "ticker", "rank", "peer", "correlation", "days")


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.7,
    least_days: int = MIN_DAYS,
    recall: float = RECALL,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find pairs with yearly correlation >= ``threshold``. Values are exact; recall is approximate.

    Most tickers share the same coverage mask in a year. Among those, a pair is compared only if it
    shares a bucket from ``build_lsh_buckets`` and its sketches are close in Hamming distance.
    ``recall`` is the collision probability for a pair at the threshold; it is higher for stronger
    pairs. The few tickers listed or delisted during the year would hash poorly, so they are
    compared exhaustively in tiles.
    """
    vectors = with_coverage_masks(build_year_vectors(returns, least_days))
    buckets = build_lsh_buckets(vectors, threshold, recall)
    words = range(_matrices.SKETCH_WORDS)
    distance = sum(
        expr(f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])") for word in words
    )
    candidates = (
        buckets.alias("a")
        .join(buckets.alias("b"), BUCKET_KEYS)
        .where("a.ticker < b.ticker")
        .where(distance <= _matrices.max_hamming_distance(threshold))
        .selectExpr("year", "a.ticker AS ticker_a", "b.ticker AS ticker_b")
        .distinct()
    )
    for side in "ab":
        join_keys = ["year", f"ticker_{side}"]
        side_vectors = vectors.select("year", "ticker", struct("days", "returns")).toDF(
            *join_keys, side
        )
        candidates = candidates.join(side_vectors, join_keys)
    schema = (
        "year int, ticker_a string, ticker_b string, correlation double, days bigint"
    )
    lsh_pairs = candidates.mapInPandas(
        partial(_matrices.correlate_pairs, least_days=least_days, threshold=threshold),
        schema,
    )
    tile_pairs = _build_partial_year_tiles(vectors, block_tickers).applyInPandas(
        lambda tile: _matrices.find_tile_correlated_pairs(tile, least_days, threshold),
        schema,
    )
    return lsh_pairs.union(tile_pairs)


def build_lsh_buckets(vectors: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Assign ``usual`` tickers to LSH buckets for the candidate self-join on ``BUCKET_KEYS``.

    Each key is a band of random projection sign bits. Band width grows with the logarithm of the
    year's ticker count to keep buckets small even under a market factor, and the number of bands
    grows to keep recall constant. The cost is about O(n^1.6) for n tickers.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")

    @pandas_udf("keys array<long>, sketch array<long>")
    def lsh_udf(batch: pd.DataFrame) -> pd.DataFrame:
        return _matrices.compute_band_keys(batch, threshold, recall)

    hashed = vectors.where("usual").select(
        "year",
        "ticker",
        lsh_udf(struct("days", "returns", "stretch", "tickers")).alias("hashes"),
    )
    return written(hashed).selectExpr(
        "year", "ticker", "hashes.sketch", "explode(hashes.keys) AS key"
    )


def cluster_by_correlation(
    returns: DataFrame,
    threshold: float = 0.6,
    least_days: int = MIN_DAYS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find connected components of each year's correlation graph, labelled by minimum ticker."""
    vectors = build_year_vectors(returns, least_days)
    edges = _apply_per_tile(
        vectors,
        block_tickers,
        lambda tile: _matrices.find_spanning_edges(tile, least_days, threshold),
        "year int, a string, b string",
    )
    labels = connected_components(edges, ["year"]).withColumnRenamed("node", "ticker")
    members = vectors.select("year", "ticker").join(labels, ["year", "ticker"], "left")
    members = members.selectExpr(
        "year", "ticker", "coalesce(component, ticker) AS cluster"
    )
    non_root_counts = labels.groupBy("year", col("component").alias("cluster")).count()
    return members.join(non_root_counts, ["year", "cluster"], "left").selectExpr(
        "year", "ticker", "cluster", "coalesce(count, 0) + 1 AS cluster_size"
    )


def compute_market_factor(
    returns: DataFrame, least_days: int = MIN_DAYS, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """Compute ticker loadings on the first principal component of each year's standardised returns.

    The ticker-by-ticker and day-by-day Gram matrices share their eigenvalues, and the latter has
    366 rows regardless of the ticker count. It is summed across blocks and decomposed exactly.
    """
    vectors = build_year_vectors(returns, least_days).where(
        "array_min(returns) < array_max(returns)"
    )
    factors = (
        _with_blocks(vectors, block_tickers)
        .groupBy("year", "block")
        .applyInPandas(_matrices.day_products, "year int, products binary")
        .groupBy("year")
        .applyInArrow(
            _matrices.leading_factor,
            "year int, weights array<double>, explained_share double",
        )
    )
    loading = pandas_udf(_matrices.loadings, "double")(
        struct("days", "returns", "weights")
    )
    return lookup_join(vectors, factors, ["year"]).select(
        "year", "ticker", loading.alias("loading"), "explained_share"
    )


def build_year_vectors(returns: DataFrame, least_days: int) -> DataFrame:
    """Collect zero-based ``days`` and their ``returns`` for each ticker-year with enough days."""
    observation = struct(
        (dayofyear("day") - 1).cast("smallint").alias("day"), "daily_return"
    )
    ticker_years = returns.groupBy("ticker", year("day").alias("year")).agg(
        collect_list(observation).alias("points")
    )
    vectors = ticker_years.selectExpr(
        "year", "ticker", "points.day AS days", "points.daily_return AS returns"
    )
    return materialize(vectors.where(size("days") >= least_days))


def with_coverage_masks(vectors: DataFrame) -> DataFrame:
    """Add ``stretch``, a bitmask of the sixths of the year in which each ticker traded.

    ``usual`` flags the year's most common mask. ``tickers`` counts the tickers with that mask, and
    ``others`` counts the rest.
    """
    parts = range(_matrices.YEAR_PARTS)
    day_counts = [
        expr(f"size(filter(days, d -> d div {_matrices.DAYS_PER_PART} = {n}))")
        for n in parts
    ]
    min_part_days = _MIN_PART_COVERAGE * array_max("counts")
    coverage_mask = sum(
        when(col("counts")[n] >= min_part_days, 1 << n).otherwise(0) for n in parts
    )
    vectors = vectors.withColumn("counts", array(day_counts))
    vectors = vectors.withColumn("stretch", coverage_mask).drop("counts")
    mask_counts_by_year = vectors.groupBy("year", "stretch").count().groupBy("year")
    yearly_stats = mask_counts_by_year.agg(
        F.max(struct("count", "stretch")).alias("most"), F.sum("count").alias("all")
    )
    # Safe to broadcast: one row per year.
    return vectors.join(broadcast(materialize(yearly_stats)), "year").selectExpr(
        *vectors.columns,
        "stretch = most.stretch AS usual",
        "most.count AS tickers",
        "all - most.count AS others",
    )


def _build_partial_year_tiles(vectors: DataFrame, block_tickers: int) -> GroupedData:
    """Build tiles pairing non-``usual`` tickers, assigned to the first blocks, with all tickers."""
    partial_blocks, usual_blocks = (
        ceil(col(name) / block_tickers) for name in ("others", "tickers")
    )
    ticker_hash = xxhash64("ticker")
    is_usual = col("usual")
    return _group_by_tile(
        vectors.where("others > 0").withColumns(
            {
                "block": when(
                    is_usual, partial_blocks + pmod(ticker_hash, usual_blocks)
                ).otherwise(pmod(ticker_hash, partial_blocks)),
                "blocks": when(is_usual, partial_blocks).otherwise(
                    partial_blocks + usual_blocks
                ),
            }
        )
    )


def _with_blocks(vectors: DataFrame, block_tickers: int) -> DataFrame:
    """Hash-partition each year's tickers into ``blocks`` of about ``block_tickers`` each."""
    block_counts = vectors.groupBy("year").agg(
        ceil(count("*") / block_tickers).alias("blocks")
    )
    # Safe to broadcast: one row per year.
    joined = vectors.join(broadcast(block_counts), "year")
    return joined.withColumn("block", pmod(xxhash64("ticker"), "blocks"))


def _apply_per_tile(
    vectors: DataFrame,
    block_tickers: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    return _group_by_tile(_with_blocks(vectors, block_tickers)).applyInPandas(
        func, schema
    )


def _group_by_tile(vectors: DataFrame) -> GroupedData:
    """Replicate and group vectors into tiles pairing their ``block`` with the first ``blocks``."""
    return (
        vectors.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .drop("blocks", "other")
        .groupBy("year", "left", "right")
    )
