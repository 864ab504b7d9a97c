"""Tests for writing and reading the bar store."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from barloom.model import BAR_COLUMNS, LISTING_SCHEMA, SPLIT_SCHEMA
from barloom.plans.session import session_settings
from barloom.store.bar_store import BarStore
from barloom.store.snapshots import SnapshotTable
from tests.builders import bar, bars_table, daily, day, listing, ny, rows, utc
from tests.compare import assert_same_rows

EDGE_CASE_TICKERS = [
    "007",
    "7",
    "3D",
    "aa",
    "AA",
    "^GSPC",
    "A+",
    "BRK.B",
    "A*",
    "A/B",
    "50%",
    "{A,B}",
    "É T",
    "",
]


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    store = BarStore(spark, str(tmp_path_factory.mktemp("store")))
    boundaries = ("09:29:59", "09:30:00", "15:59:59", "16:00:00")
    bars = [
        *daily("2020-01-01", [1.5] * 10, ticker="AAPL"),
        *daily("2020-01-01", [1.5] * 3, ticker="CAT"),
        *(
            bar(f"{date} {time}")
            for date in ("2024-01-02", "2024-07-01")
            for time in boundaries
        ),
        bar(utc("2024-01-02 03:00"), asset_type="crypto", ticker="BTC"),
    ]
    store.import_bars(bars_table(spark, bars))
    return store


def test_missing_store_reads_as_empty(store):
    assert store.bars().columns == BAR_COLUMNS
    assert store.bars().count() == 0
    assert store.catalog().count() == 0
    assert store.last_bar() is None
    assert store.last_bar(ticker_prefix="C") is None


@pytest.mark.parametrize(
    "read", ["splits", "dividends", "contract_dates", "ticker_listing"]
)
def test_missing_side_table_raises_file_not_found(store, read):
    with pytest.raises(FileNotFoundError):
        getattr(store, read)()


@pytest.mark.parametrize(
    ("selector", "count"),
    [
        ({}, 13),
        ({"ticker": "AAPL"}, 10),
        ({"ticker": ["AAPL", "CAT", "CAT", "NVDA"]}, 13),
        ({"ticker": ["CAT", *(f"T{i}" for i in range(600))]}, 3),
        ({"ticker": "NVDA"}, 0),
        ({"ticker": "A*"}, 0),
        ({"ticker": []}, 0),
        ({"asset_type": "etf"}, 0),
        ({"start": day("2020-01-03")}, 9),
        ({"ticker": "AAPL", "end": day("2020-01-01")}, 1),
        ({"asset_type": "stock", "hours": "regular"}, 0),
    ],
)
def test_selectors(filled, selector, count):
    df = filled.bars(timeframe="1day", **selector)
    assert df.columns == BAR_COLUMNS
    assert df.count() == count


def test_regular_session_is_half_open_interval_with_and_without_dst(filled):
    regular_df = filled.bars(asset_type="stock", timeframe="1min", hours="regular")
    timestamps = [
        f"{date} {time}"
        for date in ("2024-01-02", "2024-07-01")
        for time in ("09:30", "15:59:59")
    ]
    assert rows(regular_df, "ts") == [ny(ts) for ts in timestamps]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_crypto_filter_uses_new_york_dates_in_any_session_timezone(spark, filled, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert filled.bars(asset_type="crypto", end=day("2024-01-01")).count() == 1
        assert filled.bars(asset_type="crypto", start=day("2024-01-02")).count() == 0


@pytest.mark.parametrize(
    "selector",
    [
        {"hours": "regular"},
        {"hours": "regular", "asset_type": "fx"},
        {"hours": "late"},
        {"timeframe": "2min"},
    ],
)
def test_rejects_invalid_selectors_even_when_store_is_empty(store, selector):
    with pytest.raises(ValueError, match="must be one of"):
        store.bars(**selector)


def test_filtered_read_prunes_partitions_and_pushes_down_date_predicate(filled):
    df = filled.bars(timeframe="1day", ticker="CAT", start=day("2020-01-02"))
    assert [Path(file).parent.name for file in df.inputFiles()] == ["ticker=CAT"]
    assert "GreaterThanOrEqual(ts" in df._jdf.queryExecution().executedPlan().toString()


def test_long_ticker_list_prunes_partitions(spark, store):
    tickers = [f"T{i}" for i in range(110)]
    store.import_bars(
        bars_table(
            spark, [bar("2024-01-02 10:00", ticker=ticker) for ticker in tickers]
        )
    )
    assert len(store.bars(ticker=tickers[:101]).inputFiles()) == 101


def test_series_dataframe_triggers_dynamic_partition_pruning(filled):
    df = filled.bars_with_origin(filled.catalog().filter("ticker = 'CAT'"))
    assert "dynamicpruning" in df._jdf.queryExecution().optimizedPlan().toString()
    assert set(rows(df, "ticker")) == {"CAT"}


def test_last_bar(filled):
    stock_filters = {"asset_type": "stock", "timeframe": "1day"}
    assert filled.last_bar(**stock_filters) == ny("2020-01-10 16:00")
    assert filled.last_bar(**stock_filters, ticker_prefix="c") == ny("2020-01-03 16:00")
    assert filled.last_bar(**stock_filters, ticker_prefix="Z") is None
    assert filled.last_bar(asset_type="etf") is None


def test_writes_zstd_and_microsecond_timestamps_without_changing_session_conf(
    spark, filled
):
    [file] = Path(filled.bars_path).glob(
        "asset_type=stock/*/timeframe=1day/ticker=CAT/*.parquet"
    )
    parquet = pq.ParquetFile(file)
    assert parquet.metadata.row_group(0).column(0).compression == "ZSTD"
    assert str(parquet.schema_arrow.field("ts").type) == "timestamp[us, tz=UTC]"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_edge_case_tickers_round_trip(spark, store):
    bars = [bar("2024-01-02 10:00", ticker=ticker) for ticker in EDGE_CASE_TICKERS] * 2
    store.import_bars(bars_table(spark, bars))
    assert_same_rows(store.bars(), bars)
    for ticker in EDGE_CASE_TICKERS:
        assert rows(store.bars(ticker=ticker), "ticker") == [ticker, ticker]


def test_skewed_series_is_written_by_multiple_tasks(spark, store):
    literal_columns = {
        name: lit(value)
        for name, value in bar("2024-01-02 10:00", open_interest=0).items()
    }
    bars = spark.range(0, 200_000, numPartitions=8).withColumns(
        {
            **literal_columns,
            "ts": timestamp_seconds("id"),
            "volume": col("id"),
            "open_interest": col("id"),
        }
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        store.import_bars(bars.select(BAR_COLUMNS))
    assert len(store.bars().inputFiles()) > 1
    assert store.bars().count() == 200_000


def test_listings_are_looked_up_by_symbol_and_asset_type(spark, store):
    listings = [
        listing("AA", "Old Co", "2001-01-01", "2005-01-01", is_delisted=True),
        listing("AA", "New Co", "2010-01-01", "2020-01-01"),
        listing("BB", "", "2010-01-01", "2020-01-01"),
    ]
    store.import_side_table("listings", spark.createDataFrame(listings, LISTING_SCHEMA))
    matched_df = store.ticker_listing(asset_type="stock", ticker="AA")
    assert rows(matched_df, "full_name") == ["New Co", "Old Co"]
    with pytest.raises(FileNotFoundError):
        store.ticker_listing(asset_type="etf")


def test_side_table_import_overwrites_only_incoming_asset_types(spark, store):
    for batch in ([("AA", "stock"), ("FUND", "etf")], [("BB", "stock")], []):
        splits = [
            (ticker, day("2020-01-01"), 2.0, asset_type) for ticker, asset_type in batch
        ]
        store.import_side_table("splits", spark.createDataFrame(splits, SPLIT_SCHEMA))
    assert rows(store.splits(), "ticker") == ["BB", "FUND"]


def test_snapshot_stays_readable_until_replacement_commits(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    table.replace(spark.range(3), {"notes": spark.range(1)})
    previous_df = table.read()

    failing_df = spark.range(3).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, {"notes": spark.range(10, 11)})
    assert rows(table.read(), "id") == [0, 1, 2]

    table.replace(table.read().filter("id > 0"), {"notes": spark.range(20, 21)})
    assert rows(table.read(), "id") == [1, 2]
    assert rows(previous_df, "id") == [0, 1, 2]
    assert rows(table.log("notes", "id bigint"), "id") == [0, 20]


def test_corrupt_file_fails_checksum_on_read(spark, store):
    store.import_bars(bars_table(spark, daily("2020-01-01", [1.5])))
    [file] = Path(store.bars_path).rglob("ticker=*/*")
    # Simulate corruption by flipping one bit in the first column's value.
    column = pq.read_metadata(file).row_group(0).column(0)
    content = bytearray(file.read_bytes())
    content[column.data_page_offset + column.total_compressed_size - 6] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum"):
        store.bars().collect()
