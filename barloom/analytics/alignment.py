"""As-of join of stock bars to a benchmark index, without look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from barloom.operators.filters import select_bar_type
from barloom.plans.blocks import with_block
from barloom.plans.joins import lookup_join


def with_index_level(bars: DataFrame, benchmark: str | None = None) -> DataFrame:
    """Add the latest benchmark level at or before each stock minute bar, with no staleness limit.

    ``benchmark`` is an index ticker, by default the one with the most minute bars. The as-of lookup
    runs once per distinct timestamp, partitioned by time block, and joins to the bars on ``ts``.
    """
    stocks = select_bar_type(bars, "stock", timeframe="1min")
    indices = select_bar_type(bars, "index", "UNADJUSTED", "1min")
    if benchmark is None:
        top_index = (
            indices.groupBy("ticker").count().orderBy(desc("count"), "ticker").first()
        )
        benchmark = top_index and top_index.ticker

    levels = indices.filter(col("ticker") == lit(benchmark)).filter("close > 0")
    timeline = with_block(
        levels.select("timeframe", "ts", "close")
        .unionByName(stocks.select("timeframe", "ts"), allowMissingColumns=True)
        .groupBy("timeframe", "ts")
        .agg(F.max("close").alias("close"))
        .withColumn(
            "level",
            expr("nvl2(close, struct(ts AS index_ts, close AS index_close), NULL)"),
        )
    )
    prior_blocks_window = (
        Window.partitionBy("timeframe")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_levels = (
        timeline.groupBy("timeframe", "block")
        .agg(F.max("level").alias("level"))
        .select("block", F.max("level").over(prior_blocks_window).alias("inherited"))
    )
    latest = coalesce(
        F.max("level").over(Window.partitionBy("block").orderBy("ts")), "inherited"
    )
    as_of = (
        timeline.join(prior_levels, "block")
        .select("ts", latest.alias("known"))
        .select("ts", "known.*")
    )
    return lookup_join(
        stocks.select("adjustment", "ticker", "ts", "close"), as_of, ["ts"], "left"
    )
