"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column, most: int = -1) -> Column:
    """Split text on ASCII whitespace into up to ``most`` parts, dropping empty strings."""
    return array_remove(split(text, r"[\x20\x09-\x0D]+", most), "")


def document_key() -> Column:
    """Return a document join key that works even when ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body or a filter reuses it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single call, regardless of its length."""
    return expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
    )


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
