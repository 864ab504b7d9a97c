"""Worker-side implementation of the ``bar_archives`` data source, shipped along with ``_unzip``."""

import operator
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barloom.sources._unzip import (
    CORRUPTION_ERRORS,
    PAYLOAD_WITH_TICKER,
    iter_line_blocks,
    locate,
)

_PARTITION_COLUMNS = ("kind", "asset_type", "adjustment", "timeframe")
_LINE_SCHEMA = pa.schema(
    {"archive_id": pa.int64()}
    | dict.fromkeys((*_PARTITION_COLUMNS, "ticker", "member"), pa.string())
    | {"width": pa.int32(), "line_no": pa.int64(), "line": pa.string()}
)
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class BarArchiveDataSource(datasource.DataSource):
    """Data source that reads payload lines from the zip files under a landing folder."""

    @classmethod
    def name(cls) -> str:
        return "bar_archives"

    def schema(self) -> StructType:
        return from_arrow_schema(_LINE_SCHEMA)

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return _ArchiveReader(self.options)


@dataclass
class _ArchivePartition(datasource.InputPartition):
    """Input partition covering the members of one zip file that start within a byte range."""

    path: str
    offsets: range
    stated: dict


class _ArchiveReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self._folder = options["path"]
        self._split_bytes = int(options.get("splitBytes", 64 << 20))
        self._ignore_corrupt = options.get("ignoreCorruptFiles", "").lower() == "true"
        self._skips = options.get("skipByFilters", "").lower() == "true"
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Store supported filters to prune by path or member name. Spark still applies them all."""
        self._filters = [
            f for f in filters if self._skips and type(f) in _FILTER_OPERATORS
        ]
        return filters

    def partitions(self) -> list[_ArchivePartition]:
        file_system, root = locate(self._folder)
        splits, step = [], self._split_bytes
        for file in file_system.get_file_info(fs.FileSelector(root, recursive=True)):
            partition_values = dict(re.findall("/([^/=]+)=([^/]*)(?=/)", file.path))
            id_match = re.fullmatch(r"([0-9]+)\.zip", file.base_name)
            if (
                file.is_file
                and id_match
                and partition_values.keys() >= set(_PARTITION_COLUMNS)
            ):
                metadata = {"archive_id": int(id_match[1])} | {
                    name: partition_values[name] for name in _PARTITION_COLUMNS
                }
                starts = range(0, file.size + 1, step) if self._admits(metadata) else ()
                splits += [
                    _ArchivePartition(file.path, range(start, start + step), metadata)
                    for start in starts
                ]
        return splits

    def read(self, partition: _ArchivePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        file_system, _ = locate(self._folder)
        try:
            with file_system.open_input_file(partition.path) as file:
                zip_file = zipfile.ZipFile(file)
                for info in zip_file.infolist():
                    name = info.filename
                    metadata = partition.stated | {
                        "ticker": name.partition("_")[0],
                        "member": name,
                    }
                    in_partition = max(info.header_offset, 0) in partition.offsets
                    if (
                        in_partition
                        and PAYLOAD_WITH_TICKER.fullmatch(name)
                        and self._admits(metadata)
                    ):
                        yield from _read_member_lines(zip_file, info, metadata)
        except CORRUPTION_ERRORS as error:
            if not self._ignore_corrupt:
                raise ValueError(
                    f"{partition.path} is not an intact zip: {error}"
                ) from error

    def _admits(self, metadata: dict) -> bool:
        return all(
            _FILTER_OPERATORS[type(predicate)](
                metadata[predicate.attribute[0]], predicate.value
            )
            for predicate in self._filters
            if predicate.attribute[0] in metadata
        )


def _read_member_lines(
    zip_file: zipfile.ZipFile, info: zipfile.ZipInfo, metadata: dict
) -> Iterator[pa.RecordBatch]:
    if info.header_offset < 0:
        raise zipfile.BadZipFile("its start is missing")
    for block in iter_line_blocks(zip_file.open(info), 1 << 20):
        lines = pc.split_pattern(pa.array([block["text"]]), "\n").flatten()
        non_blank_indices = pc.indices_nonzero(
            pc.not_equal(pc.ascii_trim(lines, " \t"), "")
        ).cast(pa.int64())
        if len(non_blank_indices):
            lines = lines.take(non_blank_indices)
            metadata.setdefault("width", lines[0].as_py().count(",") + 1)
            metadata_columns = {
                name: pa.repeat(value, len(lines)) for name, value in metadata.items()
            }
            line_columns = {
                "line_no": pc.add(non_blank_indices, block["first_line_no"]),
                "line": lines,
            }
            yield pa.record_batch(metadata_columns | line_columns).cast(_LINE_SCHEMA)
