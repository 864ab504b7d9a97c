"""Tests for loading side tables and listings. Names and malformed inputs are synthetic."""

import csv
import random

import pytest

from barloom import (
    DamagedPayloadError,
    UnreadableArchiveError,
    load_listing_file,
    load_metafile,
)
from barloom.ingest import logs, side_tables
from barloom.sources.listings import parse_listings
from tests.builders import day, metafile_lines, rows, build_zip

LISTING_LINES_SCHEMA = "line_id bigint, line string"
DATES = "2020-01-01,2021-01-01"


def test_latest_valid_snapshot_replaces_only_its_asset_type(spark, store):
    initial_lines = [
        ("stock", "2024-01-01", "OLD.txt", "2020-01-01,2"),
        ("stock", "2024-01-02", "BRK.B.txt", "2020-01-01,50"),
        ("stock", "2024-01-02", "BRK.B.txt", "2020-01-01,50"),
        ("stock", "2024-01-02", "aa.txt", ","),
        ("stock", "2024-01-02", "._aa.txt", "binary junk"),
        ("stock", "2024-01-03", "AA.txt", "2020-02-30,2"),
        ("stock", "2024-01-04", "_readme.txt", "notes only"),
        ("etf", "2024-01-01", "SPY.txt", "2020-01-01,3"),
    ]
    side_tables.load_events(
        store, metafile_lines(spark, "splits", initial_lines), "splits"
    )
    stock_rows = [("BRK.B", 50.0), ("BRK.B", 50.0), ("aa", None)]
    assert (
        rows(store.splits().filter("asset_type = 'stock'"), "ticker", "ratio")
        == stock_rows
    )
    status_df = logs.snapshot_verdicts(store, "splits").filter("asset_type = 'stock'")
    assert [
        row[1:] for row in rows(status_df, "served_on", "status", "first_damaged_line")
    ] == [
        ("superseded", None),
        ("loaded", None),
        ("damaged", "2020-02-30,2"),
        ("empty", None),
    ]

    new_lines = [
        ("etf", "2024-02-01", "QQQ.txt", "2021-01-01,2"),
        ("stock", "2024-02-01", "AA.txt", ",2,2"),
    ]
    side_tables.load_events(store, metafile_lines(spark, "splits", new_lines), "splits")
    assert rows(store.splits(), "ticker") == ["BRK.B", "BRK.B", "QQQ", "aa"]


def test_zipped_metafiles_load_from_files(store, tmp_path):
    path = tmp_path / "served"
    path.write_bytes(
        build_zip(
            {"AA_divs.txt": "2020-01-01,.25\r\n\r\n2020-04-01,.5", "_notes.txt": "x"}
        )
    )
    assert load_metafile(store, path, "stock", "dividends") == 2
    assert rows(store.dividends(), "ticker", "amount") == [("AA", 0.25), ("AA", 0.5)]

    path.write_bytes(build_zip({"ES.txt": "2024-03-08,ESM24"}))
    assert load_metafile(store, path, "futures", "contin_audit") == 1
    assert rows(store.contract_dates(), "root", "date", "contract") == [
        ("ES", day("2024-03-08"), "ESM24")
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (build_zip({"_readme.txt": "no payload"}), DamagedPayloadError),
        (build_zip({"AA.txt": "2020-01-01,two"}), DamagedPayloadError),
        (build_zip({"AA.txt": "2020-01-01,2"})[:-5], UnreadableArchiveError),
        (b"symbol,when,factor\nAA,2020-01-01,2", DamagedPayloadError),
    ],
    ids=["empty", "damaged", "cut", "other header"],
)
def test_rejected_metafile_writes_nothing(store, tmp_path, content, error):
    (tmp_path / "served").write_bytes(content)
    with pytest.raises(error):
        load_metafile(store, tmp_path / "served", "stock", "splits")
    with pytest.raises(FileNotFoundError):
        store.splits()


def test_plain_csv_overwrites_standard_side_tables(store, tmp_path):
    path = tmp_path / "served"
    path.write_bytes(build_zip({"OLD_divs.txt": "2020-01-01,.25"}))
    load_metafile(store, path, "stock", "dividends")
    path.write_text("\nAmount, Ticker, Date\n.5,004,2021-01-01\n", encoding="utf-8")
    assert load_metafile(store, path, "stock", "dividends") == 1
    assert rows(store.dividends(), "ticker", "date", "amount") == [
        ("004", day("2021-01-01"), 0.5)
    ]

    path.write_text("root,date,contract\r\nES,,ESM24", encoding="utf-8-sig")
    assert load_metafile(store, path, "futures", "contin_audit") == 1
    assert rows(store.contract_dates(), "root", "date", "contract") == [
        ("ES", None, "ESM24")
    ]


def test_plain_csv_schema_is_inferred_from_all_rows(store, tmp_path):
    header = "symbol,staff,share,founded,,Symbol"
    lines = [
        header,
        "007,5,1,2020-01-01",
        header,
        "",
        "AA,,0.5,2020-02-29,,2020-02-30,surplus",
    ]
    (tmp_path / "served").write_text("\n".join(lines))
    assert load_metafile(store, tmp_path / "served", "stock", "company_profiles") == 2
    profiles_df = store.metafile_table("stock", "company_profiles").read()
    assert profiles_df.dtypes == [
        ("symbol", "string"),
        ("staff", "bigint"),
        ("share", "double"),
        ("founded", "date"),
        ("_5", "string"),
        ("Symbol_6", "string"),
    ]
    assert rows(profiles_df, "symbol", "staff", "share") == [
        ("007", 5, 1.0),
        ("AA", None, 0.5),
    ]


def test_listing_load_preserves_names_and_duplicates(store, tmp_path):
    lines = [
        " TICKER ,Name,First Date,Last Date",
        f'A,"X, ""Y"" Inc",{DATES}',
        ",,,",
        "B,\N{NO-BREAK SPACE}Dow, Total Return , 2020-01-01,2021-01-01 ",
        *[f"C-DELISTED,,{DATES}"] * 2,
    ]
    (tmp_path / "listing.txt").write_text("\n".join(lines), encoding="utf-8")
    assert load_listing_file(store, tmp_path / "listing.txt", "stock") == 4
    assert rows(store.ticker_listing(), "ticker", "full_name", "is_delisted") == [
        ("A", 'X, "Y" Inc', False),
        ("B", "Dow, Total Return", False),
        ("C", "", True),
        ("C", "", True),
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"A,{DATES}",
        "A,Name,2020-01-01,2021-13-01",
        "Ticker,Name,From,To",
        f'A,"Open quote,{DATES}',
    ],
)
def test_rejects_malformed_or_empty_listing(store, tmp_path, text):
    (tmp_path / "listing.txt").write_text(text)
    with pytest.raises(DamagedPayloadError):
        load_listing_file(store, tmp_path / "listing.txt", "stock")


def test_quote_parsing_matches_python_csv_module(spark):
    rng = random.Random(0)
    lines = [
        f"A,{''.join(rng.choices([*'ab ,', chr(34), chr(34)], k=8))},{DATES}"
        for _ in range(500)
    ]
    parsed = parse_listings(
        spark.createDataFrame(list(enumerate(lines)), LISTING_LINES_SCHEMA)
    )
    records = {line_id: next(csv.reader([line])) for line_id, line in enumerate(lines)}
    expected = [
        (line_id, ",".join(fields[1:-2]).strip())
        for line_id, fields in records.items()
        if fields[-1] == "2021-01-01"
    ]
    assert rows(parsed.filter("state = 'record'"), "line_id", "full_name") == expected
