"""Archive reload requests built from audit findings. Reloading is the only way to repair a series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    lit,
    substring,
    upper,
    when,
)

from barloom import model
from barloom.functions.symbols import is_delisted
from barloom.model import BAR_TYPE_KEYS, SERIES_KEYS
from barloom.sources.requests import request_verdict

_REQUEST_COLUMNS = ["kind", "period", "ticker_range", "selector"]


def build_reload_requests(stale: DataFrame, gaps: DataFrame) -> DataFrame:
    """Build full-history requests from ``stale_series`` and ``find_trading_day_gaps`` results.

    Rows whose ``verdict`` is ok have all the fields of an ``ArchiveRequest``, plus counts of the
    stale series, series with gaps and missing days that the request may fix. A ticker does not
    identify which delisted archive or which half of the contracts contains it, so such a series is
    counted in every candidate request.

    A series that no supported request covers gets its own row with a null ``kind``.
    ``unreachable_ticker`` identifies it, and ``verdict`` names the validation rule that failed.
    """
    gap_totals = gaps.groupBy(SERIES_KEYS).agg(
        F.sum("missing_days").alias("missing_days")
    )
    findings = gap_totals.unionByName(
        stale.select(*SERIES_KEYS, "first_event"), allowMissingColumns=True
    )
    kind = (
        when((col("asset_type") == "stock") & is_delisted(col("ticker")), "delisted")
        .when(expr("asset_type = 'futures' AND adjustment = 'UNADJUSTED'"), "contracts")
        .otherwise("bars")
    )
    needs_ticker_range = (kind == "bars") & col("asset_type").isin(*model.EQUITY_TYPES)
    request_fields = {
        "kind": kind,
        "period": when(kind == "bars", "full"),
        "ticker_range": when(needs_ticker_range, upper(substring("ticker", 1, 1))),
    }
    is_supported = col("verdict") == "ok"
    selectors = when(
        col("kind") == "delisted", lit(list(model.DELISTED_ARCHIVES))
    ).when(col("kind") == "contracts", lit(list(model.CONTRACT_HALVES)))
    requests = (
        findings.withColumns(request_fields)
        .withColumn("verdict", request_verdict())
        .withColumns({name: when(is_supported, col(name)) for name in request_fields})
        .withColumn("selector", explode_outer(selectors))
        .withColumn("unreachable_ticker", when(~is_supported, col("ticker")))
    )
    return requests.groupBy(
        *BAR_TYPE_KEYS, *_REQUEST_COLUMNS, "verdict", "unreachable_ticker"
    ).agg(
        count("first_event").alias("stale_series"),
        count("missing_days").alias("series_with_gaps"),
        expr("coalesce(sum(missing_days), 0) AS missing_days"),
    )
