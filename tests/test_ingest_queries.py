"""Compare archive and batch jobs on the sample tables with a sequential reference ingestion."""

from collections import defaultdict
from datetime import date
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.ingest import queries
from barloom.model import BAR_TYPE_KEYS, SERIES_KEYS
from barloom.sources import queries as source_queries
from barloom.streaming.queries import stream_ingest_archives
from tests.builders import NEW_YORK, build_zip
from tests.compare import assert_same_rows, run_sql, get_queries_with_sql
from tests.naive import (
    NaiveStore,
    split_numbered_lines,
    extract_payloads,
    read_table_rows,
)


@pytest.fixture(scope="module")
def bars(data_dir):
    return read_table_rows(data_dir, "bars")


@pytest.fixture(scope="module")
def archives(data_dir):
    return sorted(
        read_table_rows(data_dir, "bar_archives"),
        key=lambda archive: archive["archive_id"],
    )


def filter_rows(table: list[dict], **allowed: tuple) -> list[dict]:
    return [
        row
        for row in table
        if all(row[name] in values for name, values in allowed.items())
    ]


def test_archive_lines(spark, data_dir, archives):
    expected = [
        {
            "archive_id": archive["archive_id"],
            "member": name,
            "line_no": line_no,
            "line": line,
        }
        for archive in archives
        for name, data in (extract_payloads(archive["content"]) or {}).items()
        for line_no, line in split_numbered_lines(data)
    ]
    assert_same_rows(source_queries.archive_lines(spark, data_dir), expected)


def test_payload_manifest(spark, data_dir, archives):
    expected = []
    for archive in archives:
        payloads = {
            name: data
            for name, data in (extract_payloads(archive["content"]) or {}).items()
            if "_" in name
        }
        field_counts = (
            line.count(",") + 1
            for data in payloads.values()
            for _, line in split_numbered_lines(data)
        )
        field_count = next(field_counts, 6)
        for ticker in {name.split("_")[0] for name in payloads}:
            members = [name for name in payloads if name.startswith(f"{ticker}_")]
            expected.append(
                {
                    "archive_id": archive["archive_id"],
                    "ticker": ticker,
                    "members": "|".join(members),
                    "payloads": len(members),
                    "bytes": sum(len(payloads[name]) for name in members),
                    "width": field_count,
                }
            )
    assert_same_rows(source_queries.payload_manifest(spark, data_dir), expected)


def test_ingest_bar_archives(spark, data_dir, bars, archives):
    expected = NaiveStore(bars).file_archives(archives)
    assert_same_rows(queries.ingest_bar_archives(spark, data_dir), expected)


def test_archive_conflicts_reports_all_conflicting_archives(
    spark, data_dir, bars, archives
):
    rejected = filter_rows(
        NaiveStore(bars).file_archives(archives), outcome=("conflict",)
    )
    actual = queries.archive_conflicts(spark, data_dir).collect()
    assert (
        {row.archive_id for row in actual}
        == {row["archive_id"] for row in rejected}
        != set()
    )
    assert all(
        row.first_ts != row.held_first_ts or row.last_ts < row.held_last_ts
        for row in actual
    )


def test_ingest_summary_matches_ingestion_into_empty_store(spark, data_dir, archives):
    summaries = {
        row.archive_id: row for row in queries.ingest_summary(spark, data_dir).collect()
    }
    for archive in archives:
        summary = summaries[archive["archive_id"]]
        expected = NaiveStore().file_archive({**archive, "period": "full"})
        assert (summary.fault or "filed") == expected["outcome"]
        assert summary.fault or (summary.tickers, summary.rows) == (
            expected["tickers"],
            expected["rows"],
        )


def test_ingest_payload_lines_matches_zip_ingestion(spark, data_dir):
    requests = {}
    members = defaultdict(lambda: defaultdict(str))
    for line in sorted(
        read_table_rows(data_dir, "payload_lines"), key=lambda line: line["line_no"]
    ):
        requests[line["delivery_id"]] = {
            column: line[column] for column in BAR_TYPE_KEYS
        }
        if line["line"].strip(" \t"):
            members[line["delivery_id"]][line["member"]] += line["line"] + "\n"
    expected = NaiveStore().file_archives(
        [
            {
                **bar_type,
                "archive_id": delivery_id,
                "period": "full",
                "content": build_zip(members[delivery_id]),
            }
            for delivery_id, bar_type in requests.items()
        ]
    )
    actual = queries.ingest_payload_lines(spark, data_dir)
    assert {"filed", "damaged"} <= {row["outcome"] for row in expected}
    assert_same_rows(actual.withColumnRenamed("delivery_id", "archive_id"), expected)


def test_ingest_equity_bars(spark, data_dir, bars, archives):
    reference = NaiveStore(filter_rows(bars, asset_type=("stock", "etf")))
    reference.file_archives(
        filter_rows(archives, asset_type=("stock", "etf"), kind=("bars",))
    )
    assert_same_rows(queries.ingest_equity_bars(spark, data_dir), reference.bars())


def test_ingest_delisted_stocks(spark, data_dir, bars, archives):
    reference = NaiveStore(filter_rows(bars, asset_type=("stock",)))
    reference.file_archives(
        filter_rows(archives, asset_type=("stock",), kind=("delisted",))
    )
    assert_same_rows(
        queries.ingest_delisted_stocks(spark, data_dir), reference.catalog()
    )


@pytest.mark.parametrize(
    ("query", "asset_types"),
    [
        (queries.ingest_futures_bars, ("futures",)),
        (queries.ingest_index_fx_crypto_bars, ("index", "fx", "crypto")),
    ],
)
def test_ingest_into_empty_store(spark, data_dir, archives, query, asset_types):
    reference = NaiveStore()
    reference.file_archives(filter_rows(archives, asset_type=asset_types))
    assert_same_rows(query(spark, data_dir), reference.bars())


def test_stream_ingest_archives(spark, data_dir, archives):
    reference = NaiveStore()
    reference.file_archives(archives)
    expected = [
        {
            **span,
            "filings": reference.filings[tuple(span[column] for column in SERIES_KEYS)],
        }
        for span in reference.catalog()
    ]
    assert_same_rows(stream_ingest_archives(spark, data_dir), expected)


@pytest.fixture(scope="module")
def after_batches(data_dir, bars) -> NaiveStore:
    reference = NaiveStore([{**bar, "batch_id": None} for bar in bars])
    incoming_bars = read_table_rows(data_dir, "arriving_bars")
    for batch_id in sorted({bar["batch_id"] for bar in incoming_bars}):
        reference.file_bars(batch_id, filter_rows(incoming_bars, batch_id=(batch_id,)))
    return reference


def test_replace_series(spark, data_dir, after_batches):
    assert_same_rows(queries.replace_series(spark, data_dir), after_batches.bars())


def test_sweep_stock_bundle(spark, data_dir, bars, archives):
    stock_filter = {"asset_type": ("stock",), "adjustment": ("UNADJUSTED",)}
    fresh_slices = {
        (bar["timeframe"], bar["ticker"][:1])
        for bar in filter_rows(bars, **stock_filter)
        if bar["ts"].astimezone(NEW_YORK).date() >= date(2026, 11, 11)
    }
    plan = []
    for timeframe in ("1day", "1min"):
        candidates = filter_rows(archives, timeframe=(timeframe,), **stock_filter)
        for letter in ascii_uppercase:
            full_archives = filter_rows(
                candidates,
                kind=("bars",),
                period=("full",),
                ticker_range=(letter, letter.lower()),
            )
            plan += [
                (archive, (timeframe, letter) in fresh_slices)
                for archive in full_archives
            ]
        for selector in "12345":
            plan += [
                (archive, False)
                for archive in filter_rows(
                    candidates, kind=("delisted",), selector=(selector,)
                )
            ]

    reference = NaiveStore(bars)
    expected = []
    stopped = False
    for position, (archive, is_fresh) in enumerate(plan, start=1):
        row = {
            "position": position,
            "archive_id": archive["archive_id"],
            "tickers": None,
            "rows": None,
        }
        if stopped or is_fresh:
            row["outcome"] = "not_reached" if stopped else "skipped"
        else:
            row.update(reference.file_archive(archive))
            stopped = row["outcome"] != "filed"
        expected.append(row)
    assert_same_rows(queries.sweep_stock_bundle(spark, data_dir), expected)


def test_sweep_bundles_with_resume(spark, data_dir, bars, archives):
    plan, slices = (
        run_sql(get_queries_with_sql()[name][1], data_dir).to_pylist()
        for name in ("bundle_coverage", "slice_freshness")
    )

    def make_key(row: dict, kind: str, selector: str) -> tuple:
        return kind, selector, *(row[column] for column in BAR_TYPE_KEYS)

    pending = {
        make_key(row, row["kind"], row["selector"])
        for row in plan
        if row["kind"] != "bars"
    }
    pending |= {
        make_key(row, "bars", row["letter"]) for row in slices if row["must_load"]
    }
    reference = NaiveStore(bars)
    for archive in archives:
        is_slice = archive["kind"] == "bars"
        selector = (
            (archive["ticker_range"] or "").upper() if is_slice else archive["selector"]
        )
        if make_key(archive, archive["kind"], selector) in pending and (
            not is_slice or archive["period"] == "full"
        ):
            reference.file_archive(archive)
    assert_same_rows(
        queries.sweep_bundles_with_resume(spark, data_dir), reference.catalog()
    )
