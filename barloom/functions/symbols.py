"""Column functions for parsing tickers and archive member names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from barloom.functions.text import matches_fully
from barloom.model import DELISTED_SUFFIX

# The futures exchanges' delivery month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"


def strip_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from the text, if present."""
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def is_delisted(ticker: Column) -> Column:
    """Return true if the ticker has the delisted suffix."""
    return ticker.endswith(DELISTED_SUFFIX)


def base_symbol(ticker: Column) -> Column:
    """Return the exchange symbol, which another company may reuse after a delisting."""
    return strip_suffix(ticker, DELISTED_SUFFIX)


def is_data_member(member: Column) -> Column:
    """Return true unless the zip member is a nested file, a ``._`` sidecar or a ``_`` note."""
    return ~(member.contains("/") | member.startswith("._") | member.startswith("_"))


def is_payload(member: Column) -> Column:
    """Return true for an archive member that contains bars."""
    return is_data_member(member) & member.endswith(".txt")


def payload_ticker(member: Column) -> Column:
    """Extract the ticker before a payload name's first underscore; null without an underscore."""
    return when(member.contains("_"), substring_index(member, "_", 1))


def member_stem(member: Column) -> Column:
    """Remove only the last extension from a file name, so ``BRK.B.txt`` becomes ``BRK.B``."""
    return regexp_replace(member, r"\.[^.]*\z", "")


def is_contract(ticker: Column) -> Column:
    """Return true for a root followed by a month code and a two-digit year, such as ``ESH24``."""
    return matches_fully(ticker, f"(?s).+[{MONTH_CODES}][0-9]{{2}}")


def contract_root(contract: Column) -> Column:
    """Return a contract's root symbol, e.g. ``ES`` for ``ESH24``."""
    return left(contract, length(contract) - 3)


def delivery_month(contract: Column) -> Column:
    """Return the first day of a contract's delivery month, e.g. 2024-03-01 for ``ESH24``."""
    month = instr(lit(MONTH_CODES), substring(contract, -3, 1))
    year = substring(contract, -2, 2).try_cast("int")
    return add_months(lit("2000-01-01").cast("date"), year * 12 + month - 1)
