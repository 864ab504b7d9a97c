"""Read vendor reference data: zips with one headerless file per ticker, or bare (unzipped) CSVs.

All lines with the same asset type, kind and ``served_on`` date form a full snapshot of a table.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nvl,
    regexp_extract,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from barloom.functions.symbols import is_data_member, member_stem, strip_suffix
from barloom.functions.text import (
    is_blank,
    non_empty,
    parse_date,
    parse_decimal,
    parse_whole,
)
from barloom.model import METAFILE_KINDS
from barloom.plans.joins import lookup_join
from barloom.plans.scratch import written
from barloom.sources import files
from barloom.sources.archives import BINARY_FILE_SCHEMA, explode_blocks, unzip
from barloom.sources.quoted_csv import parse_csv_records
from barloom.sources.requests import absolute_path
from barloom.sources.tables import create_small_table

BARE_FILE_KEY = ["asset_type", "kind", "served_on"]

_SERVED_FILE_SCHEMA = (
    "asset_type string, kind string, served_on date, path string, size bigint"
)

# Ordered narrowest first: schema inference picks the first type that fits all of a column's values.
_PARSERS = {
    "bigint": parse_whole,
    "double": parse_decimal,
    "date": parse_date,
    "string": non_empty,
}


@dataclass(frozen=True)
class EventLayout:
    """Layout of a reference table with ``date,value`` lines in members named after their ``owner``."""

    table: str
    owner: str
    value: str
    value_type: str
    member_suffix: str = ""

    @property
    def columns(self) -> list[str]:
        """The column names expected in the header of a bare CSV for this table."""
        return [self.owner, "date", self.value]


EVENT_LAYOUTS = {
    "splits": EventLayout("splits", "ticker", "ratio", "double"),
    "dividends": EventLayout(
        "dividends", "ticker", "amount", "double", member_suffix="_divs"
    ),
    "contin_audit": EventLayout("contract_dates", "root", "contract", "string"),
}


def landed_metafiles(spark: SparkSession, folder: str) -> DataFrame:
    """List the split, dividend, contract date and company profile files under a landing folder.

    The kind, asset type and ``served_on`` date come from the path, regardless of the extension, for
    example ``kind=splits/asset_type=stock/2026-01-30.zip``. Other files are skipped.
    """
    path_pattern = (
        f"/kind=({'|'.join(METAFILE_KINDS)})"
        + r"/asset_type=([^/]+)/([-0-9]{10})[^/]*\z"
    )
    kind, asset_type, served_on = (
        regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
    )
    reader = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    landed_files = reader.option("recursiveFileLookup", True).load(str(folder))
    metadata = landed_files.select(
        asset_type, kind, parse_date(served_on), "path", "length"
    )
    return metadata.toDF(*BARE_FILE_KEY, "path", "size").dropna()


def describe_served_file(
    spark: SparkSession, path: str, asset_type: str, kind: str, served_on: date
) -> DataFrame:
    """Return one file's metadata as a DataFrame with the same columns as ``landed_metafiles``."""
    path = absolute_path(path)
    metadata = {
        "asset_type": asset_type,
        "kind": kind,
        "served_on": served_on,
        "path": path,
    }
    return create_small_table(
        spark, _SERVED_FILE_SCHEMA, [{**metadata, "size": files.file_size(spark, path)}]
    )


def read_metafiles(served: DataFrame, **size_options: int) -> DataFrame:
    """Read vendor files as metafile lines, using magic bytes to distinguish zips from bare CSVs.

    For a bare CSV, each line is a complete record with ``fields`` from ``parse_csv_records``.
    Every file yields at least a blank line, and a corrupt file yields an ``error``.
    ``size_options`` sets the block and byte range sizes for ``unzip``.
    """
    blocks = written(unzip(served, BARE_FILE_KEY, or_bare=True, **size_options))
    is_bare = expr("member IS NULL AND error IS NULL")
    lines = explode_blocks(blocks.filter(~is_bare))
    lines = lines.selectExpr(
        *BARE_FILE_KEY, "line_no AS line_id", "member", "line", "error"
    )
    csv_blocks = blocks.filter(is_bare).selectExpr(
        *BARE_FILE_KEY, "first_line_no - 1 AS offset", "text"
    )
    if not csv_blocks.isEmpty():
        lines = lines.unionByName(
            parse_csv_records(csv_blocks, BARE_FILE_KEY), allowMissingColumns=True
        )
    placeholder_lines = served.selectExpr(
        *BARE_FILE_KEY,
        "'' AS line",
        "NULL::array<string> AS fields",
        "NULL::array<boolean> AS quoted",
    )
    return written(lines.unionByName(placeholder_lines, allowMissingColumns=True))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file as ``line`` rows with a monotonically increasing ``line_id``."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS line"
    )


def parse_events(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of ``splits``, ``dividends`` or ``contin_audit`` into that table's columns.

    Every line of the given kind is returned with a ``state``: ``record``, ``damaged``, or
    ``ignored`` for blank lines and lines outside a per-ticker member. An empty field is parsed as
    null and does not make the line malformed.
    """
    layout = EVENT_LAYOUTS[kind]
    member = col("member")
    owner = strip_suffix(member_stem(member), layout.member_suffix)
    return _parse_fields(
        _filter_by_kind(lines, kind).withColumn("fields", split("line", ",")),
        layout,
        [owner, get("fields", 0), get("fields", 1)],
        ignored=member.isNull() | ~is_data_member(member),
        well_formed=size("fields") == 2,
    )


def parse_served(lines: DataFrame, kind: str) -> DataFrame:
    """Parse ``read_metafiles`` output like ``parse_events``, including bare CSVs and corrupt zips.

    A bare CSV's header must list the table's three columns, in any order and case; otherwise all
    its lines are marked ``damaged``. A corrupt file yields a ``damaged`` row with its ``error`` as
    the line.
    """
    layout = EVENT_LAYOUTS[kind]
    lines = _filter_by_kind(lines, kind)
    is_bare = isnotnull("fields")
    zip_events = parse_events(lines.filter(~is_bare), kind).withColumns(
        {"state": expr("nvl2(error, 'damaged', state)"), "line": nvl("error", "line")}
    )

    header_names = transform("names", lambda name: lower(translate(name, " ", "")))
    has_valid_header = sort_array(header_names) == lit(sorted(layout.columns))
    csv_events = _parse_fields(
        _with_headers(lines.filter(is_bare)),
        layout,
        [
            get("fields", array_position(header_names, name).cast("int") - 1)
            for name in layout.columns
        ],
        ignored=has_valid_header & (col("line") == col("header")),
        well_formed=has_valid_header & (size("fields") == 3),
    )
    return zip_events.unionByName(csv_events.drop("header", "names"))


def parse_bare_records(lines: DataFrame) -> DataFrame:
    """Return the records of bare CSVs, each with its file's header ``names`` and its ``fields``.

    ``fields`` is null for the header row and any repeats of it. Already extracted lines that do not
    come from ``read_metafiles`` are split on every comma.
    """
    if "fields" not in lines.columns:
        lines = lines.filter(col("member").isNull() & ~is_blank(col("line")))
        lines = lines.selectExpr(
            "*", "split(line, ',') AS fields", "array(false) AS quoted"
        )
    return _with_headers(lines.filter("fields IS NOT NULL")).selectExpr(
        *BARE_FILE_KEY, "names", "if(line = header, NULL, fields) AS fields", "quoted"
    )


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer the data type of each bare CSV column and count its non-empty values.

    Quoted values are always treated as strings, so a quoted ``004`` keeps its leading zeros.
    """
    value = col("value")
    cells = records.selectExpr("*", "posexplode(names) AS (place, column_name)")
    cells = cells.withColumn("value", non_empty(get("fields", col("place"))))

    non_null_count = count(value)
    has_quoted_value = bool_or(value.isNotNull() & get("quoted", col("place")))
    data_type = when((non_null_count == 0) | has_quoted_value, "string")
    for type_name, parser in _PARSERS.items():
        data_type = data_type.when(count(parser(value)) == non_null_count, type_name)
    return cells.groupBy(
        *BARE_FILE_KEY, expr("place + 1 AS position"), "column_name"
    ).agg(
        data_type.alias("data_type"),
        count("fields").alias("rows"),
        non_null_count.alias("filled"),
    )


def build_typed_table(records: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Build a typed table from one bare CSV's records and ordered ``(column_name, data_type)`` pairs.

    Parquet requires unique column names, so an empty or duplicate name gets its position appended.
    """
    used_names, typed_columns = {""}, []
    for index, (name, data_type) in enumerate(columns):
        while name.lower() in used_names:
            name = f"{name}_{index + 1}"
        used_names.add(name.lower())
        typed_columns.append(_PARSERS[data_type](get("fields", index)).alias(name))
    return records.filter("fields IS NOT NULL").select(typed_columns)


def _filter_by_kind(lines: DataFrame, kind: str) -> DataFrame:
    lines = lines.filter(col("kind") == kind)
    return lines.filter("asset_type = 'futures'") if kind == "contin_audit" else lines


def _with_headers(lines: DataFrame) -> DataFrame:
    first_record = expr(
        "min_by(struct(line AS header, fields AS names), line_id) AS first"
    )
    headers = (
        lines.groupBy(BARE_FILE_KEY).agg(first_record).select(*BARE_FILE_KEY, "first.*")
    )
    return lookup_join(lines, headers, BARE_FILE_KEY)


def _parse_fields(
    lines: DataFrame,
    layout: EventLayout,
    raw_columns: list[Column],
    ignored: Column,
    well_formed: Column,
) -> DataFrame:
    """Parse the string ``raw_columns`` into the layout's typed columns and add a ``state``."""
    owner, raw_date, raw_value = raw_columns
    typed_columns = [
        owner,
        parse_date(raw_date),
        _PARSERS[layout.value_type](raw_value),
    ]
    parsed = lines.withColumns(dict(zip(layout.columns, typed_columns)))
    parse_failed = (isnull("date") & (raw_date != "")) | (
        isnull(layout.value) & (raw_value != "")
    )
    state = (
        when(ignored | is_blank(col("line")), "ignored")
        .when(~well_formed | parse_failed, "damaged")
        .otherwise("record")
    )
    return parsed.withColumn("state", state).drop("fields")
