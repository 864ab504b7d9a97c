"""Archive request metadata. Payloads do not include their bar type, so the request supplies it."""

import os
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from barloom import model
from barloom.errors import NotOfferedError
from barloom.functions.text import matches_fully
from barloom.sources.files import file_size
from barloom.sources.tables import create_small_table


@dataclass(frozen=True)
class ArchiveRequest:
    """The vendor request parameters for one zip archive.

    Kind ``bars`` takes a ``period``, plus a ``ticker_range`` letter for a full stock or ETF history.
    Kinds ``delisted`` and ``contracts`` take a ``selector`` instead.
    """

    asset_type: str
    timeframe: str
    adjustment: str = "UNADJUSTED"
    kind: str = "bars"
    period: str | None = "full"
    ticker_range: str | None = None
    selector: str | None = None

    def __post_init__(self) -> None:
        model.require_one_of(self.asset_type, model.ASSET_TYPES, "asset_type")
        model.require_one_of(self.timeframe, model.TIMEFRAMES, "timeframe")
        model.require_one_of(self.adjustment, model.ADJUSTMENTS, "adjustment")
        model.require_one_of(self.kind, model.ARCHIVE_KINDS, "kind")
        if self.period is not None:
            model.require_one_of(self.period, model.PERIODS, "period")
        if self.kind == "delisted":
            selectors = (*model.DELISTED_ARCHIVES, *model.DELISTED_UPDATES)
            model.require_one_of(self.selector, selectors, "selector")
        if self.kind == "contracts":
            model.require_one_of(self.selector, model.CONTRACT_HALVES, "selector")


def zip_files(
    spark: SparkSession,
    files: Sequence[tuple[str, ArchiveRequest]],
    first_id: int | None = None,
) -> DataFrame:
    """Build an archive table for zip files on shared storage, with sequential IDs in input order.

    IDs start at ``first_id``, which defaults to ``new_delivery_id()``.
    """
    if first_id is None:
        first_id = new_delivery_id()
    rows = []
    for archive_id, (path, request) in enumerate(files, start=first_id):
        path = absolute_path(path)
        size = file_size(spark, path)
        rows.append(
            {"archive_id": archive_id, **asdict(request), "path": path, "size": size}
        )
    return create_small_table(
        spark, f"{model.REQUEST_SCHEMA}, path string, size bigint", rows
    )


def new_delivery_id() -> int:
    """Generate a timestamp-based ID, which cannot collide with the IDs in a landing folder."""
    return time.time_ns()


def absolute_path(path: str | os.PathLike) -> str:
    """Return an absolute path or URI, since executors have a different working directory."""
    path = os.fspath(path)
    return path if ":/" in path else os.path.abspath(path)


def is_restated_increment() -> Column:
    """Flag incremental requests for history the vendor restates, which would mix two price bases."""
    is_restated = col("adjustment").isin(*model.RESTATED_ADJUSTMENTS)
    return coalesce(
        is_restated & col("period").isin("month", "week", "day"), lit(False)
    )


def lacks_unadjusted_timeframe() -> Column:
    """Flag unadjusted equity bar types whose timeframe the vendor does not offer."""
    return (
        col("asset_type").isin(*model.EQUITY_TYPES)
        & (col("adjustment") == "UNADJUSTED")
        & ~col("timeframe").isin(*model.UNADJUSTED_EQUITY_TIMEFRAMES)
    )


def request_verdict() -> Column:
    """Return the first vendor rule that a request violates, or ``ok`` if it is valid."""
    kind = col("kind")
    period = col("period")
    letter = col("ticker_range")
    requires_letter = col("asset_type").isin(*model.EQUITY_TYPES) & (period == "full")
    is_raw = col("adjustment").isin(*model.RAW_ADJUSTMENTS)
    return (
        when((kind == "bars") & period.isNull(), "no_period")
        .when(
            kind.isin("bars", "delisted") & lacks_unadjusted_timeframe(),
            "unadjusted_timeframe",
        )
        .when(kind != "bars", "ok")
        .when(requires_letter & letter.isNull(), "letter_missing")
        .when(~requires_letter & letter.isNotNull(), "letter_not_allowed")
        .when(~matches_fully(letter, "[A-Za-z]"), "bad_letter")
        .when((period != "full") & ~is_raw, "restated_increment")
        .otherwise("ok")
    )


def require_offered(spark: SparkSession, request: ArchiveRequest) -> None:
    """Validate a single request, raising ``NotOfferedError`` with the rule it violates, if any."""
    request_df = create_small_table(spark, model.REQUEST_SCHEMA, [asdict(request)])
    status = request_df.select(request_verdict()).first()[0]
    if status != "ok":
        raise NotOfferedError(f"{request} is not offered: {status}")
