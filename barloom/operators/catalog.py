"""Summary statistics for stored bars: spans, latest timestamps, counts and trading sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from barloom.functions.aggregates import merged_span, span
from barloom.functions.clock import (
    SESSION_CLOSE,
    SESSION_OPEN,
    market_day,
    second_of_day,
)
from barloom.model import BAR_TYPE_KEYS, SERIES_KEYS, SESSION_TYPES
from barloom.sources.tables import create_small_table

WILDCARD = "*"
_SKETCH_PRECISION = 14


def compute_series_spans(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each series' time range and row count. Gaps are ignored and duplicates are counted."""
    return bars.groupBy(*extra_keys, *SERIES_KEYS).agg(*span())


def upsert_spans(catalog: DataFrame, spans: DataFrame) -> DataFrame:
    """Upsert ``spans`` into a series- or month-level catalog, replacing all rows of matching series."""
    return catalog.join(spans, SERIES_KEYS, "left_anti").unionByName(spans)


def get_latest_timestamps(catalog: DataFrame) -> DataFrame:
    """Return the latest timestamp per partial bar type and ticker initial; ``*`` matches any value.

    A ticker that does not start with A to Z counts only under ``*``.
    """
    initial = substring("ticker", 1, 1)
    dimensions = [*BAR_TYPE_KEYS, "initial"]
    cube = (
        catalog.withColumn(
            "initial", when(initial.between("A", "Z"), initial).otherwise("")
        )
        .cube(dimensions)
        .agg(F.max("last_ts").alias("last_ts"))
    )
    return cube.fillna(WILDCARD, dimensions).filter("initial != ''")


def count_by_bar_type(bars: DataFrame) -> DataFrame:
    """Count series, tickers and bars by bar type, with subtotals and a grand total marked ``*``."""
    count_columns = {"with_volume": "volume", "with_open_interest": "open_interest"}
    per_series = bars.groupBy(SERIES_KEYS).agg(
        *span(), *(count(column).alias(name) for name, column in count_columns.items())
    )
    # Build the rollup manually, so a placeholder row can produce a grand total for empty input.
    rollup_keys = {
        key: when(col("depth") > index, col(key))
        for index, key in enumerate(BAR_TYPE_KEYS)
    }
    depths = explode(lit(list(range(len(BAR_TYPE_KEYS) + 1))))
    rollup_rows = per_series.withColumn("depth", depths).withColumns(rollup_keys)
    placeholder = create_small_table(bars.sparkSession, "ticker string", [{}])
    totals = (
        rollup_rows.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(BAR_TYPE_KEYS)
        .agg(
            count("ticker").alias("series"),
            count_distinct("ticker").alias("tickers"),
            *(F.sum(name).alias(name) for name in ("rows", *count_columns)),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return totals.fillna(WILDCARD).fillna(0)


def compute_session_spans(bars: DataFrame) -> DataFrame:
    """Return each intraday series' span, day count and volume by session: pre, regular or post."""
    time_of_day = second_of_day()
    session = (
        when(time_of_day < SESSION_OPEN, "pre")
        .when(time_of_day < SESSION_CLOSE, "regular")
        .otherwise("post")
    )
    return (
        bars.filter(col("asset_type").isin(*SESSION_TYPES))
        .filter("timeframe != '1day'")
        .groupBy(*SERIES_KEYS, session.alias("session"), market_day().alias("day"))
        .agg(*span(), F.sum("volume").alias("volume"))
        .groupBy(*SERIES_KEYS, "session")
        .agg(*merged_span(), count("*").alias("days"), F.sum("volume").alias("volume"))
    )


def estimate_activity(bars: DataFrame) -> DataFrame:
    """Estimate distinct tickers and distinct bars per asset type, by month and for ``all`` time.

    Theta sketches are exact up to 16,384 values and within about 1% beyond. They do not depend on
    row order, and the monthly sketches merge into the all-time estimate without a second scan.
    """

    def build_sketch(*columns: str) -> Column:
        return theta_sketch_agg(xxhash64(*columns), _SKETCH_PRECISION)

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, _SKETCH_PRECISION)).alias(
            name
        )

    monthly_sketches = bars.groupBy(
        trunc(market_day(), "month").alias("month"), "asset_type"
    ).agg(
        count("*").alias("rows"),
        build_sketch("ticker").alias("tickers"),
        build_sketch(*SERIES_KEYS, "ts").alias("distinct_bars"),
    )
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("asset_type", "period")
        .agg(
            F.sum("rows").alias("rows"),
            estimate_distinct("tickers"),
            estimate_distinct("distinct_bars"),
        )
    )
