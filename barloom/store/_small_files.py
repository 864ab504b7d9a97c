"""Executor-side functions for ``small_files``, operating on Arrow batches."""

import os
import stat
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from barloom.sources._folders import partition_folder, parse_partition_values

Batches = Iterator[pa.RecordBatch]

# Partition values without a column of their own are packed into this column, separated by a
# character that cannot appear in a directory name.
PACKED_KEY_COLUMN = "_levels"
SEPARATOR = "\0"

_BATCHES_PER_ROW_GROUP = 50
_BATCH_ROWS = 20_000
_FILES_PER_BATCH = 500


def write_drafts(
    batches: Batches, drafts: str, levels: list[str], umask: int
) -> Batches:
    """Write each run of rows in the same partition to a staged file under ``drafts``.

    Yields each file's ``path`` and target partition ``folder``.
    """
    attempt_id = uuid.uuid4().hex
    paths = []
    folders = []
    with _temporary_umask(umask):
        os.mkdir(f"{drafts}/{attempt_id}")
        for index, (folder, runs) in enumerate(
            groupby(_split_by_partition(batches, levels), itemgetter(0))
        ):
            paths.append(
                f"{drafts}/{attempt_id}/part-{index:05d}-{attempt_id}.zstd.parquet"
            )
            folders.append(folder)
            _write_file(paths[-1], map(itemgetter(1), runs))
    if paths:
        yield pa.record_batch({"path": paths, "folder": folders})


def place_drafts(batches: Batches, root: str, umask: int) -> Batches:
    """Move staged files into their partition directories. Retries skip files already moved."""
    for batch in batches:
        with _temporary_umask(umask):
            for path, folder in zip(
                batch["path"].to_pylist(), batch["folder"].to_pylist()
            ):
                target_path = f"{root}/{folder}/{os.path.basename(path)}"
                os.makedirs(f"{root}/{folder}", exist_ok=True)
                try:
                    os.rename(path, target_path)
                except FileNotFoundError:
                    if not os.path.exists(target_path):
                        raise
        yield batch


def entries(folder: str) -> Iterator[os.DirEntry]:
    """Yield directory entries that Spark does not treat as hidden. A missing directory has none."""
    try:
        dir_entries = os.scandir(folder)
    except FileNotFoundError:
        return
    with dir_entries:
        for entry in dir_entries:
            if not entry.name.startswith(("_", ".")) and not entry.name.endswith(
                "._COPYING_"
            ):
                yield entry


def walk_files(path: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each file at or below ``path``. Skips empty files, like Spark."""
    try:
        status = os.stat(path)
    except FileNotFoundError:
        return
    if stat.S_ISDIR(status.st_mode):
        for entry in entries(path):
            yield from walk_files(entry.path)
    elif status.st_size:
        yield path, status.st_size


def list_children(path: str) -> Iterator[str]:
    """List the child paths of a directory, or just ``path`` itself if it is a file."""
    return (
        iter([path])
        if os.path.isfile(path)
        else (entry.path for entry in entries(path))
    )


def name_folders(batches: Batches, root: str) -> Batches:
    """Yield the partition directory ``path`` for each row of partition keys."""
    for keys in filter(len, batches):
        yield pa.record_batch(
            {"path": [f"{root}/{name}" for name in _build_partition_paths(keys)]}
        )


def keep_missing(batches: Batches, root: str) -> Batches:
    """Yield the partition key rows whose directory does not exist."""
    for keys in filter(len, batches):
        yield keys.filter(
            [
                not os.path.lexists(f"{root}/{name}")
                for name in _build_partition_paths(keys)
            ]
        )


def list_entries(batches: Batches) -> Batches:
    """Expand each ``path`` with `list_children` and yield the results in batches."""
    children = (child for path in _iter_paths(batches) for child in list_children(path))
    while chunk := list(islice(children, _BATCH_ROWS)):
        yield pa.record_batch({"path": chunk})


def list_files(batches: Batches) -> Batches:
    """Yield the ``path`` and ``size`` of the files at or below each ``path``."""
    file_infos = (info for path in _iter_paths(batches) for info in walk_files(path))
    while chunk := list(islice(file_infos, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], ["path", "size"]
        )


def label_files(batches: Batches, root: str, levels: list[str]) -> Batches:
    """Yield each file's ``size`` with the string values of ``levels`` parsed from its ``path``."""
    for batch in filter(len, batches):
        parsed = _parse_partition_columns(batch["path"].to_pylist(), root)
        partition_cols = {
            level: parsed.get(level, pa.nulls(len(batch), pa.string()))
            for level in levels
        }
        yield pa.record_batch({**partition_cols, "size": batch["size"]})


def read_files(
    batches: Batches, root: str, schema: pa.Schema, skip_broken: bool
) -> Batches:
    """Read the file at each ``path``, adding the partition values encoded in that path."""
    paths, buffered, row_count = [], [], 0
    for path in _iter_paths(batches):
        for batch in _read_file(path, skip_broken):
            is_full = row_count >= _BATCH_ROWS or len(buffered) >= _FILES_PER_BATCH
            if buffered and (is_full or batch.schema != buffered[0].schema):
                yield _with_partition_columns(buffered, paths, root, schema)
                paths, buffered, row_count = [], [], 0
            paths.append(path)
            buffered.append(batch)
            row_count += len(batch)
    if buffered:
        yield _with_partition_columns(buffered, paths, root, schema)


def _iter_paths(batches: Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _read_file(path: str, skip_broken: bool) -> Batches:
    options = {"page_checksum_verification": True, "coerce_int96_timestamp_unit": "us"}
    # A file deleted after listing is an error even when corrupt files are skipped.
    with pa.OSFile(path) as file:
        try:
            yield from pq.ParquetFile(file, **options).iter_batches(
                _BATCH_ROWS, use_threads=False
            )
        except (OSError, ValueError, pa.ArrowNotImplementedError) as error:
            if not skip_broken:
                raise OSError(f"cannot read {path}: {error}") from error


def _parse_partition_columns(paths: list[str], root: str) -> dict[str, pa.Array]:
    partition_specs = [
        parse_partition_values(path.removeprefix(root).rpartition("/")[0])
        for path in paths
    ]
    return {
        level: pa.array([spec.get(level) for spec in partition_specs], pa.string())
        for level in set().union(*partition_specs)
    }


def _with_partition_columns(
    batches: list[pa.RecordBatch], paths: list[str], root: str, schema: pa.Schema
) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    partition_cols = _parse_partition_columns(paths, root)
    batch_indices = np.repeat(
        np.arange(len(batches)), [len(batch) for batch in batches]
    )

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in partition_cols:
            return partition_cols[field.name].cast(field.type).take(batch_indices)
        if field.name in table.schema.names:
            return table[field.name].combine_chunks().cast(field.type)
        return pa.nulls(len(table), field.type)

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def _build_partition_paths(keys: pa.RecordBatch) -> list[str]:
    values = zip(*(column.cast(pa.string()).to_pylist() for column in keys.columns))
    levels = keys.schema.names
    return ["/".join(map(partition_folder, levels, key)) for key in values]


def _split_by_partition(
    batches: Batches, levels: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_cols = [
            name for name in (PACKED_KEY_COLUMN, *levels) if name in batch.schema.names
        ]
        keys, rows = batch.select(key_cols), batch.drop_columns(key_cols)
        run_ends = [
            pc.run_end_encode(column).run_ends.to_numpy() for column in keys.columns
        ]
        ends = np.unique(np.concatenate(run_ends)).tolist()
        starts = [0, *ends[:-1]]
        folders = _build_partition_paths(
            _unpack_partition_keys(keys.take(starts), levels)
        )
        for folder, start, end in zip(folders, starts, ends):
            yield folder, rows.slice(start, end - start)


def _unpack_partition_keys(keys: pa.RecordBatch, levels: list[str]) -> pa.RecordBatch:
    """Return a key column for each of ``levels``, unpacking any stored in ``PACKED_KEY_COLUMN``."""
    if packed_levels := [level for level in levels if level not in keys.schema.names]:
        values = (
            packed_key.split(SEPARATOR)
            for packed_key in keys[PACKED_KEY_COLUMN].to_pylist()
        )
        for level, *column in zip(packed_levels, *values, strict=True):
            keys = keys.append_column(level, pa.array(column, pa.string()))
    return keys.select(levels)


def _write_file(path: str, batches: Batches) -> None:
    row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
    schema = pa.schema([field.with_nullable(True) for field in row_group[0].schema])
    options = {
        "compression": "zstd",
        "compression_level": 3,
        "use_dictionary": False,
        "write_page_checksum": True,
        "store_schema": False,
    }
    file = pa.output_stream(path, compression=None, buffer_size=64 << 10)
    with file, pq.ParquetWriter(file, schema, **options) as writer:
        while row_group:
            columns = pa.Table.from_batches(row_group).columns
            writer.write_table(pa.Table.from_arrays(columns, schema=schema))
            row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))


@contextmanager
def _temporary_umask(umask: int) -> Iterator[None]:
    previous_umask = os.umask(umask)
    try:
        yield
    finally:
        os.umask(previous_umask)
