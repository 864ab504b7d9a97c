"""Historical market bars on Spark: ingest vendor archives, then store and analyse the bars."""

from barloom.errors import (
    ConflictingBarsError,
    DamagedPayloadError,
    NotOfferedError,
    RefusedError,
    UnfinishedCommitWarning,
    UnreadableArchiveError,
)
from barloom.ingest.archives import Filed, file_archive, file_archives, file_unzipped
from barloom.ingest.batches import file_batches, merge_increments
from barloom.ingest.derived import refresh_adjusted
from barloom.ingest.recovery import catalog_faults, recover
from barloom.ingest.side_tables import load_listing_file, load_metafile, load_served
from barloom.ingest.sweeps import Swept, sweep_bundle, sweep_bundles
from barloom.maintenance.compaction import compact
from barloom.maintenance.replicas import changed_months, sync_replica, sync_side_tables
from barloom.maintenance.retention import superseded_copies
from barloom.maintenance.scrubbing import damaged_months, restore
from barloom.operators.bundles import Bundle
from barloom.operators.sessions import session_calendar
from barloom.quality.cleaning import publish_clean, quarantine
from barloom.sources.archives import landed_zips
from barloom.sources.metafiles import landed_metafiles
from barloom.sources.payload_files import read_payload_folder
from barloom.sources.requests import ArchiveRequest, zip_files
from barloom.sources.zip_source import scan_archives
from barloom.store.bar_store import BarStore

__all__ = [
    "ArchiveRequest",
    "BarStore",
    "Bundle",
    "ConflictingBarsError",
    "DamagedPayloadError",
    "Filed",
    "NotOfferedError",
    "RefusedError",
    "Swept",
    "UnfinishedCommitWarning",
    "UnreadableArchiveError",
    "catalog_faults",
    "changed_months",
    "compact",
    "damaged_months",
    "file_archive",
    "file_archives",
    "file_batches",
    "file_unzipped",
    "landed_metafiles",
    "landed_zips",
    "load_listing_file",
    "load_metafile",
    "load_served",
    "merge_increments",
    "publish_clean",
    "quarantine",
    "read_payload_folder",
    "recover",
    "refresh_adjusted",
    "restore",
    "scan_archives",
    "session_calendar",
    "superseded_copies",
    "sweep_bundle",
    "sweep_bundles",
    "sync_replica",
    "sync_side_tables",
    "zip_files",
]
