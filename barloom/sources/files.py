"""File system helpers that use the Hadoop API, so they work with any path Spark supports."""

import logging
import re
import uuid

from pyspark.sql import SparkSession

from barloom.sources import _folders

_log = logging.getLogger(__name__)

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{},]")

partition_folder = _folders.partition_folder


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for a ``file:`` path, or None for any other scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_umask(spark: SparkSession) -> int:
    """Return the umask that this session applies to new files and folders."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.hadoop.fs.permission.FsPermission.getUMask(
        hadoop_conf
    ).toShort()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return _GLOB_SYNTAX.sub(r"\\\g<0>", text)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return True if at least one path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes. Raises ``FileNotFoundError`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return file_system.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders; fail if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


class TempFolder:
    """A new, uniquely named temporary folder. This library never deletes any other kind of folder.

    As a context manager, it returns its path and is deleted on exit unless the block raises.
    With ``lazily``, the folder is not created until the first write.
    """

    def __init__(self, spark: SparkSession, prefix: str, *, lazily: bool = False):
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        if not lazily:
            self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is not None:
            _log.warning(
                "the job failed; its work in progress is kept in %s", self.path
            )
        else:
            self.remove()
