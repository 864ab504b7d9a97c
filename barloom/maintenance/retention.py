"""Report a store's obsolete directories. The library never deletes them itself."""

from pyspark.sql import DataFrame

from barloom.sources import files
from barloom.sources.tables import create_small_table
from barloom.store.bar_store import BarStore
from barloom.store.small_files import DRAFTS_DIR


def superseded_copies(store: BarStore) -> DataFrame:
    """List ``table``, ``path`` and ``bytes`` for directories not needed by new reads or recovery.

    These are old versions of the catalog and side tables, excluding their logs and any month
    digests still in use, and bars orphaned by failed jobs, excluding those that ``recover`` still
    needs. Call this only while no other job is writing to the store, and wait for in-flight reads
    to finish before deleting anything.
    """
    spark, tables = store.spark, store.side_tables()
    obsolete_dirs = [
        ("catalog", path)
        for path in store.catalog_table.superseded(store.digest_versions())
    ]
    obsolete_dirs += [
        (name, path) for name, table in tables.items() for path in table.superseded()
    ]
    recovery_dirs = {staging.folder for staging in store.failed_commits().values()}
    incomplete_writes_glob = (
        f"{store.bars_path}/{{.spark-staging-*,_temporary,{DRAFTS_DIR}-*}}"
    )
    for pattern in (f"{store.staging_prefix}-*", incomplete_writes_glob):
        obsolete_dirs += [
            ("bars", path)
            for path in files.glob(spark, pattern)
            if path not in recovery_dirs
        ]
    return create_small_table(
        spark,
        "table string, path string, bytes bigint",
        [
            {"table": name, "path": path, "bytes": files.get_folder_size(spark, path)}
            for name, path in obsolete_dirs
        ],
    )
