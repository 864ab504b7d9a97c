"""Per-ticker window specs for tables with few rows per timestamp or day."""

from pyspark.sql import Window, WindowSpec


def ticker_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``ticker`` and the remaining ``keys``.

    ``ticker`` comes first because Spark's sort prefix comparison uses only the first column, and
    the other keys have low cardinality.
    """
    return Window.partitionBy("ticker", *(key for key in keys if key != "ticker"))


def daily_ticker_window(*keys: str) -> WindowSpec:
    """Return ``ticker_window`` ordered by ``day``.

    Partition size is bounded by the number of days, regardless of the number of bars per day.
    """
    return ticker_window(*keys).orderBy("day")
