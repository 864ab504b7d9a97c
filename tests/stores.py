"""Test helpers for inspecting a store's files and metadata."""

from pathlib import Path

from barloom import BarStore
from barloom.model import SERIES_KEYS, SPAN_COLUMNS
from barloom.operators.catalog import compute_series_spans
from barloom.store import digests
from tests.compare import assert_same_rows


def die(*arguments, **options):
    raise OSError("lost the cluster")


def list_bar_files(store: BarStore) -> set[Path]:
    return set(Path(store.bars_path).rglob("*.parquet"))


def find_rewritten_partitions(store: BarStore, files_before: set[Path]) -> set[str]:
    """Return the partitions with added or removed files, as paths starting at the ticker level."""
    changed_files = (
        file.relative_to(store.bars_path)
        for file in files_before ^ list_bar_files(store)
    )
    return {"/".join(file.parts[3:-1]) for file in changed_files}


def assert_metadata_matches_bars(store: BarStore) -> None:
    """Assert that the catalog and monthly digests match the stored bars."""
    assert_same_rows(
        store.catalog().select(*SERIES_KEYS, *SPAN_COLUMNS),
        compute_series_spans(store.bars()),
    )
    digest_columns = [*digests.MONTH_KEY, *SPAN_COLUMNS, "digest"]
    expected_df = digests.month_digests(store.bars_with_origin())
    assert_same_rows(
        store.month_digests().select(digest_columns), expected_df.select(digest_columns)
    )
