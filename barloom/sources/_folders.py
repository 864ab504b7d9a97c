"""Formatting and parsing of Hive-style partition folder names."""

import re
from urllib.parse import unquote

# The characters that Spark percent-encodes in a partition folder's name.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: str | None) -> str:
    """Return the folder name that Spark uses for a partition value."""
    encoded = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or ""
    )
    return f"{column}={encoded or _HIVE_DEFAULT_PARTITION}"


def parse_partition_values(folders: str) -> dict[str, str | None]:
    """Parse a partition path into a mapping of column names to values."""
    parts = (folder.partition("=") for folder in folders.split("/") if "=" in folder)
    return {
        column: None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for column, _, value in parts
    }
