"""Tests for the files recovery reads and the catalog it publishes. The corruption is synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import barloom
from barloom.model import SERIES_KEYS
from barloom.plans.session import session_settings
from barloom.store import _small_files
from barloom.store.partitions import write_partitions
from barloom.store.small_files import MANY_FILES_SETTING
from tests.builders import bars_table, daily, rows
from tests.compare import assert_same_rows
from tests.stores import assert_metadata_matches_bars, list_bar_files


def append_bar_files(
    store, bars: list[dict], delivery_id: int, version: int | None
) -> None:
    lineage_exprs = (
        f"{delivery_id}L AS delivery_id",
        f"bigint({version or 'NULL'}) AS version",
    )
    df = bars_table(store.spark, bars).selectExpr("*", *lineage_exprs)
    write_partitions(df, store.bars_path, SERIES_KEYS, ["ts"], "append")


def test_recovery_rereads_only_files_of_series_with_multiple_versions(
    spark, store, tmp_path, monkeypatch
):
    existing = [
        bar
        for ticker in ("AA", "AB", "AC")
        for bar in daily("2020-01-01", [1], ticker=ticker)
    ]
    store.import_bars(bars_table(spark, existing))
    append_bar_files(
        store, daily("2020-01-01", [2, 2]), 1, store.catalog_table.reserve_version()
    )
    log_path = tmp_path / "opened"
    original_read_files = _small_files.read_files

    def read_and_log_paths(batches, **kwargs):
        batches = list(batches)
        with open(log_path, "a") as file:
            file.writelines(
                f"{path}\n" for batch in batches for path in batch["path"].to_pylist()
            )
        return original_read_files(batches, **kwargs)

    monkeypatch.setattr(_small_files, "read_files", read_and_log_paths)
    expected = {
        file: 2 if file.parent.name == "ticker=AA" else 1
        for file in list_bar_files(store)
    }
    with session_settings(spark, {MANY_FILES_SETTING: "2"}):
        barloom.recover(store)
    assert Counter(map(Path, log_path.read_text().splitlines())) == expected


@pytest.mark.parametrize("many_files", ["2", "1000"])
def test_recovered_catalog_includes_retained_version_and_its_appended_bars(
    spark, store, many_files
):
    existing = {
        ticker: daily("2020-01-31", [1, 1], ticker=ticker)
        for ticker in ("", "CUT", "GROWN")
    }
    appended = {
        ticker: daily("2020-02-02", [2], ticker=ticker)
        for ticker in (*existing, "LATE")
    }
    complete_bars = daily("2020-01-31", [3] * 40, ticker="")
    truncated_bars = daily("2020-01-31", [3], ticker="CUT")
    store.import_bars(bars_table(spark, sum(existing.values(), [])))
    append_bar_files(store, sum(appended.values(), []), 1, None)
    append_bar_files(
        store, complete_bars + truncated_bars, 2, store.catalog_table.reserve_version()
    )

    with session_settings(spark, {MANY_FILES_SETTING: many_files}):
        barloom.recover(store)
    other_bars = [
        bar
        for bars in (*existing.values(), *appended.values())
        for bar in bars
        if bar["ticker"]
    ]
    assert_same_rows(store.bars(), complete_bars + other_bars)
    assert rows(store.catalog(), "ticker", "rows", "delivery_id") == [
        ("", 40, 2),
        ("CUT", 3, 1),
        ("GROWN", 3, 1),
        ("LATE", 1, 1),
    ]
    assert_metadata_matches_bars(store)
