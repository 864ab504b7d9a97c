"""Single-machine reference implementations of the Spark jobs, one delivery or series at a time."""

import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pandas as pd
import pyarrow.parquet as pq

from barloom.model import (
    BAR_TYPE_KEYS,
    RESTATED_ADJUSTMENTS,
    SERIES_KEYS,
    VALUE_COLUMNS,
)
from tests.builders import NEW_YORK

_DECIMAL = r"(-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]{1,2})?)?"
_LINE = re.compile(
    rf"\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d(:\d\d)?)?"
    rf"(,{_DECIMAL}){{4}}(,(-?\d{{1,18}})?){{0,2}}",
    re.ASCII,
)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def series_closes(data_dir: str) -> dict[tuple, pd.Series]:
    """Return the maximum positive close per timestamp for each series, sorted by timestamp."""
    bars = pq.read_table(f"{data_dir}/bars.parquet").to_pandas().query("close > 0")
    return {
        key: series.groupby("ts").close.max()
        for key, series in bars.groupby(SERIES_KEYS)
    }


def group_by_series(bars: list[dict]) -> dict[tuple, list[dict]]:
    bars_by_series = defaultdict(list)
    for bar in bars:
        bars_by_series[tuple(bar[column] for column in SERIES_KEYS)].append(bar)
    return dict(bars_by_series)


def extract_payloads(content: bytes) -> dict[str, bytes] | None:
    """Return a zip archive's payloads by file name, or None if the archive is corrupt."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        members = {name: zip_file.read(name) for name in sorted(zip_file.namelist())}
    except (zipfile.BadZipFile, zlib.error):
        return None
    return {
        name: data
        for name, data in members.items()
        if name.endswith(".txt")
        and "/" not in name
        and not name.startswith(("._", "_"))
    }


def split_numbered_lines(data: bytes) -> list[tuple[int, str]]:
    """Return a payload's non-blank lines with their 1-based line numbers."""
    return [
        (
            line_number,
            re.sub("[\udc80-\udcff]", "�", line.decode(errors="surrogateescape")),
        )
        for line_number, line in enumerate(data.splitlines(), start=1)
        if line.strip(b" \t")
    ]


def parse_line(line: str, asset_type: str) -> dict:
    """Parse a line into a UTC timestamp and values; raise ``ValueError`` if it is malformed."""
    if not _LINE.fullmatch(line):
        raise ValueError(line)
    raw_ts, *raw_values = line.split(",")
    local_ts = datetime.fromisoformat(raw_ts).replace(
        tzinfo=UTC if asset_type == "crypto" else NEW_YORK
    )
    bar = {
        "ts": max(local_ts.replace(fold=fold).astimezone(UTC) for fold in (0, 1)),
        **dict.fromkeys(VALUE_COLUMNS),
    }
    for index, (column, raw_value) in enumerate(zip(VALUE_COLUMNS, raw_values)):
        if raw_value:
            bar[column] = float(raw_value) if index < 4 else int(raw_value)
    return bar


class NaiveStore:
    """In-memory reference store backed by dictionaries."""

    def __init__(self, bars: list[dict] = ()):
        self.series = group_by_series(bars)
        self.source = {}
        self.filings = Counter()

    def file_bars(self, delivery_id: int, bars: list[dict]) -> bool:
        incoming = group_by_series(bars)
        for key in incoming.keys() & self.series.keys():
            new_ts, old_ts = (
                [bar["ts"] for bar in series[key]] for series in (incoming, self.series)
            )
            if min(new_ts) != min(old_ts) or max(new_ts) < max(old_ts):
                return False
        self.series.update(incoming)
        self.source.update(dict.fromkeys(incoming, delivery_id))
        self.filings.update(incoming.keys())
        return True

    def file_archive(self, archive: dict) -> dict:
        def build_result(
            outcome: str, ticker_count: int | None = None, row_count: int | None = None
        ) -> dict:
            return {
                "archive_id": archive["archive_id"],
                "outcome": outcome,
                "tickers": ticker_count,
                "rows": row_count,
            }

        is_incremental = archive["period"] in ("month", "week", "day")
        if is_incremental and archive["adjustment"] in RESTATED_ADJUSTMENTS:
            return build_result("not_offered")
        payloads = extract_payloads(archive["content"])
        if payloads is None:
            return build_result("unreadable")
        lines = [
            (name, line)
            for name, data in payloads.items()
            for _, line in split_numbered_lines(data)
        ]
        delimiter_counts = {line.count(",") for _, line in lines}
        if len(delimiter_counts) > 1 or any("_" not in name for name in payloads):
            return build_result("damaged")
        bar_type = {column: archive[column] for column in BAR_TYPE_KEYS}
        try:
            bars = [
                {
                    **parse_line(line, archive["asset_type"]),
                    **bar_type,
                    "ticker": name.split("_")[0],
                }
                for name, line in lines
            ]
        except ValueError:
            return build_result("damaged")
        if not self.file_bars(archive["archive_id"], bars):
            return build_result("conflict")
        return build_result(
            "filed", len({name.split("_")[0] for name in payloads}), len(bars)
        )

    def file_archives(self, archives: list[dict]) -> list[dict]:
        return [
            self.file_archive(archive)
            for archive in sorted(archives, key=lambda x: x["archive_id"])
        ]

    def bars(self) -> list[dict]:
        return [bar for bars in self.series.values() for bar in bars]

    def catalog(self) -> list[dict]:
        return [
            {
                **dict(zip(SERIES_KEYS, key)),
                "first_ts": min(bar["ts"] for bar in bars),
                "last_ts": max(bar["ts"] for bar in bars),
                "rows": len(bars),
                "archive_id": self.source.get(key),
            }
            for key, bars in self.series.items()
        ]
