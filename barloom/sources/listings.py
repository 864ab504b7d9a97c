"""Read and parse vendor ticker listings: CSV records of symbol, name, start date and end date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
    zip_with,
)

from barloom.functions.symbols import base_symbol, is_delisted
from barloom.functions.text import parse_date, strip
from barloom.sources.metafiles import read_numbered_lines

# Matches a comma, an optional quoted part (group 1), and the rest up to the next comma (group 2).
_CSV_FIELD = r',(?:"((?:[^"]++|"")*+)"?)?+([^,]*+)'


def read_listing(
    spark: SparkSession, path: str, asset_type: str, served_on: date
) -> DataFrame:
    """Read a listing file as numbered lines with ``asset_type`` and ``served_on`` columns."""
    lines = read_numbered_lines(spark, str(path))
    return lines.withColumns(
        {"asset_type": lit(asset_type), "served_on": lit(served_on)}
    )


def parse_listings(lines: DataFrame) -> DataFrame:
    """Parse listing lines into the listing's columns and a ``state``, as ``parse_events`` does.

    Names can contain unquoted commas, which rules out Spark's CSV reader with its fixed number of
    columns. The symbol is the first field, the dates are the last two, and everything in between is
    the name.
    """
    prefixed_line = concat(lit(","), "line")
    unquoted_fields = zip_with(
        regexp_extract_all(prefixed_line, lit(_CSV_FIELD), 1),
        regexp_extract_all(prefixed_line, lit(_CSV_FIELD), 2),
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    split_fields = when(col("line").contains('"'), unquoted_fields).otherwise(
        split("line", ",")
    )
    fields = col("fields")
    num_fields = size(fields)
    symbol = get(fields, 0)
    name = array_join(F.slice(fields, 2, greatest(num_fields - 3, lit(0))), ",")
    parsed = lines.withColumn("fields", split_fields).withColumns(
        {
            "ticker": base_symbol(symbol),
            "full_name": strip(name),
            "start_date": parse_date(strip(get(fields, num_fields - 2))),
            "end_date": parse_date(strip(get(fields, num_fields - 1))),
            "is_delisted": is_delisted(symbol),
        }
    )
    state = (
        when(
            (array_join(fields, "") == "") | (lower(strip(symbol)) == "ticker"),
            "ignored",
        )
        .when(
            (num_fields < 4) | expr("start_date IS NULL OR end_date IS NULL"), "damaged"
        )
        .otherwise("record")
    )
    return parsed.withColumn("state", state).drop("fields")
