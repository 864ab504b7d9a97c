"""Tests for loading reference tables from quoted CSV. Names and malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from barloom import DamagedPayloadError, landed_metafiles, load_metafile, load_served
from barloom.sources.metafiles import read_metafiles
from barloom.sources.quoted_csv import DELIMITERS
from tests.builders import day, rows


def write_landing_file(
    folder, kind: str, asset_type: str, served_on: str, text: str
) -> None:
    path = folder / f"kind={kind}/asset_type={asset_type}/{served_on}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.mark.parametrize(
    "sizes", [{}, {"block_chars": 1}, {"block_chars": 23, "split_bytes": 101}]
)
def test_parsing_matches_python_csv_module_for_any_dialect_and_block_size(
    spark, tmp_path, sizes
):
    rng, expected = random.Random(0), []
    tokens = [
        *DELIMITERS,
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "é",
        "\U0001f600",
        "word",
    ]
    for index, delimiter in enumerate(DELIMITERS):
        buffer = io.StringIO()
        values = [
            ["".join(rng.choices(tokens, k=n)) for n in (0, 3, 9)] for _ in range(60)
        ]
        csv.writer(buffer, delimiter=delimiter).writerows(
            [["a", "b,;|\t", "c"], *values]
        )
        # Add stray quotes in unquoted fields, text after a closing quote, and a multiline field.
        noise = "".join(rng.choices(['"', '"', delimiter, "x", "\n"], k=300))
        text = f'{buffer.getvalue()}{noise}x"\n"' + "line\n" * 50 + '"'
        write_landing_file(
            tmp_path, "company_profiles", f"type{index}", "2026-01-01", f"\ufeff{text}"
        )
        records = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        expected += [(f"type{index}", record) for record in records if record]

    lines = read_metafiles(landed_metafiles(spark, tmp_path), **sizes).filter(
        "fields IS NOT NULL"
    )
    assert [
        (asset_type, fields)
        for asset_type, _, fields in rows(lines, "asset_type", "line_id", "fields")
    ] == expected


def test_quoted_values_load_intact_as_strings(store, tmp_path):
    path = tmp_path / "served"
    path.write_bytes(
        b'ticker,name,sector,staff\r\n"004","Acme, Inc.",Tools,5\r\n'
        b'"7","The ""B""\r\n Co\\",5" disks,""'
    )
    assert load_metafile(store, path, "stock", "company_profiles") == 2
    df = store.metafile_table("stock", "company_profiles").read()
    assert rows(df, *df.columns) == [
        ("004", "Acme, Inc.", "Tools", 5),
        ("7", 'The "B"\r\n Co\\', '5" disks', None),
    ]

    path.write_text(
        '"Ticker";"Date";"Ratio"\n"AAA";"2020-01-02";"2"\n"B;B";2020-01-03;.5\n'
    )
    assert load_metafile(store, path, "stock", "splits") == 2
    assert rows(store.splits(), "ticker", "date", "ratio") == [
        ("AAA", day("2020-01-02"), 2.0),
        ("B;B", day("2020-01-03"), 0.5),
    ]

    path.write_text('ticker,date,ratio\nAAA,2020-01-02,2\n"BB')
    with pytest.raises(DamagedPayloadError, match="ends inside a quoted field"):
        load_metafile(store, path, "stock", "splits")


def test_loads_latest_valid_file_per_asset_type(spark, store, tmp_path):
    landing_files = {
        ("stock", "2026-01-01"): 'name\n"Old"',
        ("stock", "2026-01-02"): 'name\n"New, Inc."',
        ("stock", "2026-01-03"): 'name\n"Cut',
        ("stock", "2026-01-04"): "name\n",
        ("etf", "2026-01-01"): "name|fee\nFund, A|.5",
    }
    for file_key, text in landing_files.items():
        write_landing_file(tmp_path / "landing", "company_profiles", *file_key, text)
    results = load_served(
        store, landed_metafiles(spark, tmp_path / "landing"), "company_profiles"
    )
    statuses = [
        status for *_, status in rows(results, "asset_type", "served_on", "status")
    ]
    assert statuses == ["loaded", "superseded", "loaded", "damaged", "empty"]
    for asset_type, name in (("stock", "New, Inc."), ("etf", "Fund, A")):
        assert rows(
            store.metafile_table(asset_type, "company_profiles").read(), "name"
        ) == [name]
