"""Errors for rejected input. Bulk jobs report these as rows; single-file calls raise them."""

from pyspark.sql import DataFrame


class UnfinishedCommitWarning(UserWarning):
    """A read met a commit that is running or has failed, so it may lack bars of that commit."""


class RefusedError(ValueError):
    """The entire input was rejected; stored data is unchanged."""


class NotOfferedError(RefusedError):
    """The request specifies an unsupported combination of parameters."""


class UnreadableArchiveError(RefusedError):
    """The archive is corrupt or is not a zip file."""


class DamagedPayloadError(RefusedError):
    """A file contains malformed lines or has no data."""


class ConflictingBarsError(RefusedError):
    """Incoming bars are not a continuation of the stored history for the same tickers.

    ``conflicts`` has a row for each of the ``count`` tickers, with the stored and incoming time
    ranges. These rows are also recorded in the store's conflict log under ``archive_id``.
    """

    def __init__(
        self,
        path: str,
        archive_id: int,
        conflicts: DataFrame,
        count: int,
        examples: str,
    ):
        super().__init__(
            f"archive {archive_id}, {path}, conflicts in {count} series: {examples}"
        )
        self.archive_id = archive_id
        self.conflicts = conflicts
        self.count = count
