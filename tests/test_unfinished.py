"""Tests for reads after a commit deletes a partition directory and then fails."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from barloom import UnfinishedCommitWarning, recover
from barloom.store import bar_store
from tests.builders import bars_table, daily, day, rows
from tests.stores import die


@contextmanager
def stopping_without(monkeypatch, folder: str):
    def delete_partition_and_fail(bars, path, *args):
        shutil.rmtree(*Path(path).rglob(folder))
        die()

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(bar_store, "write_partitions", delete_partition_and_fail)
        yield


def test_deleted_partition_is_fully_readable_before_and_after_recovery(
    spark, store, monkeypatch
):
    def read_with_warning(**filters) -> list[tuple]:
        with pytest.warns(UnfinishedCommitWarning):
            return rows(store.bars(**filters), "ticker", "close")

    existing = daily("2020-01-01", [1]) + daily(
        "2020-01-01", [5], ticker="BB", asset_type="etf"
    )
    store.import_bars(bars_table(spark, existing))
    with stopping_without(monkeypatch, "ticker=AA"):
        store.import_bars(bars_table(spark, daily("2020-01-01", [2, 3])))
    assert read_with_warning() == [("AA", 2), ("AA", 3), ("BB", 5)]
    assert read_with_warning(asset_type="etf") == [("BB", 5)]
    assert read_with_warning(ticker="AA", start=day("2020-01-02")) == [("AA", 3)]

    store.import_bars(bars_table(spark, daily("2020-01-01", [7], ticker="CC")))
    rows_before_recovery = read_with_warning()
    assert rows_before_recovery == [("AA", 2), ("AA", 3), ("BB", 5), ("CC", 7)]
    recover(store)
    assert rows(store.bars(), "ticker", "close") == rows_before_recovery
