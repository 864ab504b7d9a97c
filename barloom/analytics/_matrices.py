"""Executor-side dense linear algebra for correlations and factors, on bounded blocks of tickers.

Each input row is one ticker-year: ``days`` (zero-based day of year) and the matching ``returns``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

YEAR_DAYS = 366
YEAR_PARTS = 6
DAYS_PER_PART = YEAR_DAYS // YEAR_PARTS
SKETCH_WORDS = 8

_CHUNK_ROWS = 128
# Rank peers on rounded correlations, so that equal pairs tie regardless of their tile.
RANKING_DIGITS = 12
# Variance below this fraction of the sum of squares is rounding error: the series is constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Baseline market-driven correlation between any two stocks, assumed when sizing LSH bands.
_MARKET_CORRELATION = 0.3
_SKETCH_BITS = 64 * SKETCH_WORDS


def find_tile_top_peers(
    tile: pd.DataFrame, least_days: int, count: int
) -> pd.DataFrame:
    """Return each ticker's ``count`` most correlated peers from the opposite side of the tile."""
    left, right, correlation, days = _correlate_tile(tile, least_days)
    sides = [(left, right, correlation, days)]
    if left is not right:
        sides.append((right, left, correlation.T, days.T))
    matches = []
    for tickers, peers, corr, common_days in sides:
        scores = np.ascontiguousarray(corr).round(RANKING_DIGITS)
        for _ in range(min(count, len(peers))):
            best = scores.argmax(axis=1)
            rows = np.flatnonzero(scores[np.arange(len(best)), best] > -np.inf)
            best = best[rows]
            matches.append(
                (tickers[rows], peers[best], corr[rows, best], common_days[rows, best])
            )
            scores[rows, best] = -np.inf
    return _build_pairs_frame(tile, *map(np.concatenate, zip(*matches)))


def correlate_pairs(
    batches: Iterator[pd.DataFrame], least_days: int, threshold: float
) -> Iterator[pd.DataFrame]:
    """Yield the vector pairs (``a``, ``b``) whose exact correlation is at least ``threshold``."""
    for pairs in batches:
        (x, has_x), (y, has_y) = (
            _to_dense_matrices(pd.DataFrame(list(pairs[side]))) for side in "ab"
        )
        operands = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        days, *sums = (
            np.einsum("ij,ij->i", *operand_pair) for operand_pair in operands
        )
        scored = pairs.drop(columns=["a", "b"]).assign(
            correlation=_pearson(days, *sums), days=days.astype(np.int64)
        )
        yield scored[(scored.days >= least_days) & (scored.correlation >= threshold)]


def find_tile_correlated_pairs(
    tile: pd.DataFrame, least_days: int, threshold: float
) -> pd.DataFrame:
    """Return a tile's pairs with correlation >= ``threshold``, as ``ticker_a < ticker_b``."""
    left, right, correlation, days = _correlate_tile(tile, least_days)
    meets_threshold = correlation >= threshold
    pairs = np.nonzero(np.triu(meets_threshold) if left is right else meets_threshold)
    a, b = np.sort([left[pairs[0]], right[pairs[1]]], axis=0)
    metrics = {"correlation": correlation[pairs], "days": days[pairs].astype(np.int64)}
    return pd.DataFrame(
        {"year": tile.year.iloc[0], "ticker_a": a, "ticker_b": b, **metrics}
    )


def find_spanning_edges(
    tile: pd.DataFrame, least_days: int, threshold: float
) -> pd.DataFrame:
    """Reduce a tile's correlation graph to at most one edge per ticker, preserving connectivity."""
    left, right, correlation, _ = _correlate_tile(tile, least_days)
    src, dst = np.nonzero(correlation >= threshold)
    tickers = left if left is right else np.concatenate([left, right])
    dst += len(tickers) - len(right)
    roots = np.arange(len(tickers))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    edges = pd.DataFrame({"year": tile.year.iloc[0], "a": tickers, "b": tickers[roots]})
    return edges[edges.a != edges.b]


def compute_band_keys(
    vectors: pd.DataFrame, threshold: float, recall: float
) -> pd.DataFrame:
    """Compute each ticker's LSH band keys and SimHash sketch over its ``stretch`` coverage mask.

    Band width is chosen so that about one of the year's ``tickers`` falls in a bucket by chance.
    """
    values, present = _to_dense_matrices(vectors)
    present *= (
        vectors.stretch.to_numpy()[:, None] >> np.arange(YEAR_DAYS) // DAYS_PER_PART
    ) & 1
    means = (values * present).sum(axis=1, keepdims=True) / present.sum(
        axis=1, keepdims=True
    )
    values = (values - means) * present

    def simhash(matrix: np.ndarray, count: int, seed: int) -> np.ndarray:
        return (
            matrix @ np.random.default_rng(seed).standard_normal((YEAR_DAYS, count)) > 0
        )

    band_widths = np.ceil(
        np.log(vectors.tickers.to_numpy())
        / -math.log(_sign_collision_probability(_MARKET_CORRELATION))
    )
    keys = {}
    for width in np.unique(band_widths).astype(int):
        rows = np.flatnonzero(band_widths == width)
        subset, bit_weights = values[rows], 1 << np.arange(width)
        bands = range(
            1,
            1
            + math.ceil(
                -math.log(1 - recall) / _sign_collision_probability(threshold) ** width
            ),
        )
        band_keys = [
            band << width | simhash(subset, width, band) @ bit_weights for band in bands
        ]
        keys.update(zip(rows, np.column_stack(band_keys)))
    sketches = np.packbits(simhash(values, _SKETCH_BITS, 0), axis=1).view(np.int64)
    return pd.DataFrame(
        {"keys": [keys[row] for row in range(len(values))], "sketch": list(sketches)}
    )


def max_hamming_distance(threshold: float) -> int:
    """Return the expected sketch distance at ``threshold`` plus five standard deviations."""
    p_match = _sign_collision_probability(threshold)
    return math.ceil(
        _SKETCH_BITS * (1 - p_match)
        + 5 * math.sqrt(_SKETCH_BITS * p_match * (1 - p_match))
    )


def day_products(block: pd.DataFrame) -> pd.DataFrame:
    """Compute a block's partial day-by-day Gram matrix; a column of ones adds the per-day sums."""
    augmented = np.column_stack([_standardise_returns(block), np.ones(len(block))])
    return pd.DataFrame(
        {
            "year": [block.year.iloc[0]],
            "products": [(augmented.T @ augmented).tobytes()],
        }
    )


def leading_factor(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a year's daily ``weights``, which map a ticker's returns to its factor loading."""
    total = np.zeros((YEAR_DAYS + 1, YEAR_DAYS + 1))
    for batch in batches:
        for partial_gram in batch["products"]:
            total += np.frombuffer(partial_gram.as_py()).reshape(total.shape)
    gram = total[:-1, :-1]
    day_sums = total[-1, :-1]
    num_tickers = total[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    weights = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    if day_sums @ weights < 0:
        weights = -weights
    yield pa.record_batch(
        {
            "year": pa.array([key[0]]),
            "weights": [weights],
            "explained_share": [eigenvalues[-1] / num_tickers],
        }
    )


def loadings(vectors: pd.DataFrame) -> pd.Series:
    """Compute each ticker's factor loading from its year's ``weights``."""
    return pd.Series(
        (_standardise_returns(vectors) * np.stack(vectors.weights)).sum(axis=1)
    )


def _sign_collision_probability(correlation: float) -> float:
    """Return the probability that two vectors with this correlation project to the same sign."""
    return 1 - math.acos(correlation) / math.pi


def _standardise_returns(vectors: pd.DataFrame) -> np.ndarray:
    """Centre returns on their mean and scale them to unit norm, with missing days set to zero."""
    values, present = _to_dense_matrices(vectors)
    values -= present * (values.sum(axis=1) / present.sum(axis=1))[:, None]
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _to_dense_matrices(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled ticker-by-day matrix of returns and a 0/1 mask of observed days.

    Returns are centred on the median to keep downstream sums numerically stable despite outliers.
    """
    values = np.zeros((len(vectors), YEAR_DAYS))
    present = np.zeros_like(values)
    for row, (days, returns) in enumerate(zip(vectors.days, vectors.returns)):
        median_idx = len(returns) // 2
        values[row, days] = returns - np.partition(returns, median_idx)[median_idx]
        present[row, days] = 1
    return values, present


def _correlate_tile(tile: pd.DataFrame, least_days: int) -> tuple[np.ndarray, ...]:
    """Return each side's sorted tickers, correlations (-inf if undefined) and common day counts.

    For a diagonal tile (a block paired with itself), both ticker arrays are the same object.
    """
    tile = tile.sort_values("ticker")
    values, present = _to_dense_matrices(tile)
    traded = present.any(axis=0)
    values = values[:, traded]
    present = present[:, traded]
    tickers = tile.ticker.to_numpy()
    is_left = (tile.block == tile.left).to_numpy()
    is_right = (tile.block == tile.right).to_numpy()
    correlation, days = _correlate(
        values[is_left], present[is_left], values[is_right], present[is_right]
    )
    correlation[days < least_days] = -np.inf
    if tile.left.iloc[0] != tile.right.iloc[0]:
        return tickers[is_left], tickers[is_right], correlation, days
    correlation = np.minimum(correlation, correlation.T)
    np.fill_diagonal(correlation, -np.inf)
    return tickers, tickers, correlation, days


def _correlate(
    left: np.ndarray,
    left_present: np.ndarray,
    right: np.ndarray,
    right_present: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each pair's Pearson correlation over its common days, using six matrix products."""
    correlation = np.empty((len(left), len(right)))
    days = np.empty(correlation.shape, np.int16)
    y = right.T
    has_y = right_present.T
    y_squared = np.square(right).T
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        x, has_x = left[chunk], left_present[chunk]
        days[chunk] = common_days = has_x @ has_y
        sums = x @ has_y, has_x @ y, np.square(x) @ has_y, has_x @ y_squared, x @ y
        correlation[chunk] = _pearson(common_days, *sums)
    return correlation, days


def _pearson(common_days: np.ndarray, *sums: np.ndarray) -> np.ndarray:
    """Compute correlations from sums over ``common_days``; -inf where either series is constant."""
    sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(all="ignore"):
        ss_x = sum_xx - sum_x * sum_x / common_days
        ss_y = sum_yy - sum_y * sum_y / common_days
        pearson = (sum_xy - sum_x * sum_y / common_days) / np.sqrt(ss_x * ss_y)
    has_variance = (ss_x > _ZERO_VARIANCE_TOLERANCE * sum_xx) & (
        ss_y > _ZERO_VARIANCE_TOLERANCE * sum_yy
    )
    return np.where(has_variance, pearson.clip(-1, 1), -np.inf)


def _build_pairs_frame(
    tile: pd.DataFrame,
    tickers: np.ndarray,
    peers: np.ndarray,
    correlation: np.ndarray,
    days: np.ndarray,
) -> pd.DataFrame:
    columns = {
        "ticker": tickers,
        "peer": peers,
        "correlation": correlation,
        "days": days,
    }
    return pd.DataFrame({"year": tile.year.iloc[0], **columns})
