"""Strict parsers for the vendor's text fields.

Spark's casts accept padding, partial dates such as ``2020-01`` and values such as ``NaN``. In
vendor files these indicate corruption, so each parser returns null unless the format matches.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, when

# Possessive quantifiers keep matching linear on concatenated lines of many kilobytes.
WHOLE = r"-?[0-9]{1,18}+"
DECIMAL = r"-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]{1,2}+)?+"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = rf"{DATE}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    # The comparison short-circuits for nearly every line and is far cheaper than the regex.
    return (line < "!") & matches_fully(line, r"[ \t]*+")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def non_empty(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(field != "", field)


def parse_whole(field: Column) -> Column:
    """Parse an integer of up to 18 digits; decimals such as ``100.0`` yield null."""
    return when(matches_fully(field, WHOLE), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return when(matches_fully(field, DECIMAL), field.try_cast("double"))


def parse_date(field: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date."""
    return when(matches_fully(field, DATE), field.try_cast("date"))


def parse_timestamp(field: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD[ HH:MM[:SS]]`` timestamp into local seconds since 1970-01-01."""
    return when(
        matches_fully(field, TIMESTAMP_PATTERN), parse_timestamp_unchecked(field)
    )


def parse_timestamp_unchecked(field: Column) -> Column:
    """Like ``parse_timestamp``, but assume the field already matches ``TIMESTAMP_PATTERN``."""
    since_epoch = field.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return since_epoch.cast("bigint")
