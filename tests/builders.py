"""Builders for small test inputs. All tickers, names and prices are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from barloom import model
from barloom.sources.tables import create_small_table

NEW_YORK = ZoneInfo("America/New_York")


def ny(timestamp: str) -> datetime:
    """Parse a New York local time and convert it to UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=NEW_YORK).astimezone(UTC)


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def bar(ts: str | datetime, price: float | None = 10.0, **overrides) -> dict:
    """Build a bar, by default an unadjusted minute bar for stock AA with equal OHLC prices."""
    return {
        "ts": ny(ts) if isinstance(ts, str) else ts,
        **dict.fromkeys(model.PRICE_COLUMNS, None if price is None else float(price)),
        "volume": 100,
        "open_interest": None,
        "asset_type": "stock",
        "adjustment": "UNADJUSTED",
        "timeframe": "1min",
        "ticker": "AA",
        **overrides,
    }


def daily(start_date: str, prices, **overrides) -> list[dict]:
    """Build daily bars on consecutive calendar days, timestamped 16:00 New York time."""
    overrides = {"timeframe": "1day", **overrides}
    return [
        bar(f"{day(start_date) + timedelta(days=offset)} 16:00", price, **overrides)
        for offset, price in enumerate(prices)
    ]


def bars_table(spark: SparkSession, bars: list[dict]) -> DataFrame:
    return create_small_table(spark, model.BAR_SCHEMA, bars)


def batches_table(spark: SparkSession, bars: list[dict]) -> DataFrame:
    return create_small_table(spark, model.BATCH_SCHEMA, bars)


def listing(
    ticker: str, name: str, start: str, end: str, is_delisted: bool = False
) -> tuple:
    return ticker, name, day(start), day(end), is_delisted, "stock"


def payload(start_date: str, days: int) -> str:
    """Build a six-field daily CSV payload. Values are derived from the date and vary by day."""
    lines = []
    for offset in range(days):
        bar_date = day(start_date) + timedelta(days=offset)
        low = 30 + bar_date.toordinal() % 97 / 4
        values = (low + 0.75, low + 3.25, low, low + 2, 4200 + 17 * bar_date.day)
        lines.append(",".join([f"{bar_date} 16:00", *map(str, values)]) + "\n")
    return "".join(lines)


def build_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(archive_id: int, content: dict | bytes, **overrides) -> dict:
    """Build an archive row, by default a full, unadjusted, daily stock archive for the letter A."""
    return {
        "archive_id": archive_id,
        "kind": "bars",
        "asset_type": "stock",
        "adjustment": "UNADJUSTED",
        "timeframe": "1day",
        "period": "full",
        "ticker_range": "A",
        "selector": None,
        "content": build_zip(content) if isinstance(content, dict) else content,
        **overrides,
    }


def archives_table(spark: SparkSession, archives: list[dict]) -> DataFrame:
    return create_small_table(spark, model.TABLE_SCHEMAS["bar_archives"], archives)


def rows(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    arrow_table = df.select(*columns).orderBy(*columns).toArrow()
    values = [column.to_pylist() for column in arrow_table.columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def metafile_lines(spark: SparkSession, kind: str, records: list[tuple]) -> DataFrame:
    """Build metafile lines of one kind from ``(asset_type, served_on, member, line)`` tuples."""
    return spark.createDataFrame(
        [
            (line_id, asset_type, kind, day(served_on), member, line)
            for line_id, (asset_type, served_on, member, line) in enumerate(records)
        ],
        model.TABLE_SCHEMAS["metafile_lines"],
    )


def returns_table(
    spark: SparkSession, returns: Mapping[str, Iterable[float]]
) -> DataFrame:
    """Build returns per ticker on consecutive days from 2024-01-01; NaN marks a missing day."""
    records = [
        (ticker, day("2024-01-01") + timedelta(days=offset), float(value))
        for ticker, values in returns.items()
        for offset, value in enumerate(values)
        if not math.isnan(value)
    ]
    return spark.createDataFrame(
        records, "ticker string, day date, daily_return double"
    )
