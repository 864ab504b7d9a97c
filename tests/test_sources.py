"""Tests for reading zip archives, payload lines and requests. Malformed inputs are synthetic."""

import zipfile

import pytest

from barloom import (
    ArchiveRequest,
    NotOfferedError,
    landed_zips,
    read_payload_folder,
    zip_files,
)
from barloom.functions.text import is_blank
from barloom.model import REQUEST_SCHEMA, TABLE_SCHEMAS
from barloom.plans.scratch import written
from barloom.plans.session import session_settings
from barloom.sources import archives, payloads
from barloom.sources.requests import request_verdict
from tests.builders import archive, archives_table, payload, rows, utc, build_zip
from tests.compare import assert_same_rows

VALID_LINE = "2020-01-02 16:00:00,7,9,.25,8.5,340"


def lines_table(spark, lines, asset_type="stock", member="AA_1.txt"):
    numbered_lines = [
        (1, asset_type, "UNADJUSTED", "1min", member, *line)
        for line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(numbered_lines, TABLE_SCHEMAS["payload_lines"])


@pytest.mark.parametrize("block_chars", [1, 3, 1 << 20])
def test_handles_mixed_line_endings_blank_lines_and_invalid_utf8(spark, block_chars):
    content = b"a\r\n\r\nb\r \t\nc\xe2\x82,\xff\n\x0c\n\xc3\xa9\xe2\x80\xa8 "
    blocks = archives.unzip(
        archives_table(spark, [archive(1, {"AA.txt": content})]),
        block_chars=block_chars,
    )
    expected = [
        (1, "a"),
        (3, "b"),
        (5, "c��,�"),
        (6, "\x0c"),
        (7, "é\N{LINE SEPARATOR} "),
    ]
    assert rows(archives.payload_lines(blocks), "line_no", "line") == expected


def test_invalid_zip_yields_error_and_no_lines(spark):
    valid_zip = build_zip(
        {"AA_1.txt": "first", "BB_1.txt": "second"}, zipfile.ZIP_STORED
    )
    contents = [
        valid_zip,
        valid_zip[:-10],
        valid_zip.replace(b"second", b"sec0nd"),
        b"Invalid user",
        b"",
        build_zip({}),
    ]
    blocks = archives.unzip(
        archives_table(spark, [archive(*args) for args in enumerate(contents)])
    )
    assert rows(archives.find_unreadable_archives(blocks), "archive_id") == [1, 2, 3, 4]
    assert rows(archives.payload_lines(blocks), "archive_id", "line") == [
        (0, "first"),
        (0, "second"),
    ]


def test_manifest_groups_payloads_by_ticker(spark):
    members = {
        "AA_2.txt": "1,2,3,4,5,6,7\n",
        "AA_1.txt": " \n1,2,3,4,5\n",
        "BB_1.txt": "",
        "A.txt": "no ticker",
        "._AA_1.txt": "sidecar",
        "_readme.txt": "note",
        "sub/CC_1.txt": "nested",
        "DD_1.csv": "no payload",
    }
    df = archives_table(spark, [archive(1, members), archive(2, {"CC_1.txt": "\n"})])
    assert rows(
        archives.build_manifest(df), "ticker", "members", "payloads", "bytes", "width"
    ) == [
        ("AA", "AA_1.txt|AA_2.txt", 2, 26, 5),
        ("BB", "BB_1.txt", 1, 0, 5),
        ("CC", "CC_1.txt", 1, 1, 6),
    ]


def test_finds_misfiled_tickers(spark):
    def build_archive(archive_id, tickers, **request):
        return archive(
            archive_id, {f"{ticker}_1.txt": "" for ticker in tickers}, **request
        )

    records = [
        build_archive(1, ["AA", "BB", "AB-DELISTED"], ticker_range="a"),
        build_archive(2, ["CC", "CC-DELISTED"], kind="delisted", ticker_range=None),
        build_archive(3, ["ES", "ESH24"], kind="contracts", ticker_range=None),
    ]
    assert rows(
        archives.find_misfiled_tickers(archives_table(spark, records)),
        "ticker",
        "problem",
    ) == [
        ("AB-DELISTED", "delisted"),
        ("BB", "wrong_letter"),
        ("CC", "not_delisted"),
        ("ES", "no_contract"),
    ]


def test_zip_split_by_byte_range_matches_in_memory_read(spark, tmp_path):
    content = build_zip({f"T{i}_1.txt": payload("2020-01-01", i) for i in range(30)})
    path = tmp_path / "with space.zip"
    path.write_bytes(content)
    files_df = zip_files(spark, [(path, ArchiveRequest("fx", "1day"))], first_id=1)
    blocks_from_path = archives.unzip(files_df, split_bytes=500)
    blocks_from_content = archives.unzip(archives_table(spark, [archive(1, content)]))
    assert blocks_from_path.rdd.getNumPartitions() > 5
    assert_same_rows(blocks_from_path, blocks_from_content)


def test_single_archive_row_is_decompressed_by_multiple_tasks(spark):
    members = {f"A{i}_1.txt": payload("2020-01-01", 20) for i in range(30)}
    blocks = archives.unzip(
        archives_table(spark, [archive(1, members)]), split_bytes=500
    )
    member_tasks = rows(
        blocks.selectExpr("member", "spark_partition_id() AS task"), "member", "task"
    )
    assert [member for member, _ in member_tasks] == sorted(members)
    assert len({task for _, task in member_tasks}) > 3


def test_large_archive_is_staged_once_and_matches_unsplit_read(
    spark, tmp_path, monkeypatch
):
    large_zip = build_zip({f"T{i}_1.txt": payload("2020-01-01", i) for i in range(30)})
    contents = [
        large_zip,
        large_zip[:-40],
        large_zip[40:],
        build_zip({"AA_1.txt": VALID_LINE}),
        b"",
    ]
    df = archives_table(spark, [archive(*args) for args in enumerate(contents)])
    monkeypatch.setattr(archives, "scratch_path", lambda *_: str(tmp_path / "landed"))
    split_df = written(archives.unzip(df, split_bytes=500))
    unsplit_df = written(archives.unzip(df))

    assert sorted(file.read_bytes() for file in tmp_path.glob("landed/*")) == sorted(
        contents[:3]
    )
    assert_same_rows(
        split_df.filter("error IS NULL"), unsplit_df.filter("error IS NULL")
    )
    assert rows(archives.find_unreadable_archives(split_df), "archive_id") == [1, 2, 4]


def test_missing_zip_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.zip"):
        zip_files(spark, [(tmp_path / "absent.zip", ArchiveRequest("fx", "1day"))])


@pytest.mark.parametrize("split_bytes", ["100", "128m"])
def test_extracted_directory_matches_zip_for_any_split_size(
    spark, tmp_path, split_bytes
):
    members = {
        "AA_1.txt": payload("2020-01-01", 20).encode(),
        "^A+ B%_1.txt": b"a\r\n\r\nb\r \t\nc\xff",
        "._AA_1.txt": b"sidecar",
        "AA_1.csv": b"no payload",
    }
    for name, content in members.items():
        (tmp_path / name).write_bytes(content)
    expected = archives.payload_lines(
        archives.unzip(archives_table(spark, [archive(1, members)]))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = read_payload_folder(
            spark, tmp_path, ArchiveRequest("fx", "1day"), delivery_id=1
        )
    actual = lines.filter(~is_blank(lines.line)).withColumnRenamed(
        "delivery_id", "archive_id"
    )
    assert_same_rows(actual.select(expected.columns), expected)
    assert rows(lines.filter("member LIKE '^%'"), "line_no") == [1, 2, 3, 4, 5]


def test_rejects_incremental_directory_load_of_restated_series(spark, tmp_path):
    weekly_request = ArchiveRequest("stock", "1day", "adj_split", period="week")
    with pytest.raises(NotOfferedError, match="restated_increment"):
        read_payload_folder(spark, tmp_path, weekly_request)


def test_landed_zips_parses_request_from_path(spark, tmp_path):
    partition_path = (
        "kind=delisted/asset_type=stock/adjustment=adj_split/timeframe=1min/selector=3"
    )
    landing_dir = tmp_path / partition_path
    landing_dir.mkdir(parents=True)
    (landing_dir / "0017.zip").write_bytes(build_zip({}))
    archives_df = landed_zips(spark.read, str(tmp_path))
    assert rows(
        archives_df, "archive_id", "kind", "timeframe", "period", "selector"
    ) == [(17, "delisted", "1min", None, "3")]
    (landing_dir / "17.zip").write_bytes(build_zip({}))
    with pytest.raises(ValueError, match="same id"):
        archives.unzip(landed_zips(spark.read, str(tmp_path)))
    (tmp_path / "stray.zip").write_bytes(build_zip({}))
    with pytest.raises(Exception, match="stray.zip"):
        landed_zips(spark.read, str(tmp_path)).collect()


def test_malformed_lines_report_rejection_reason(spark):
    expected = {
        VALID_LINE: None,
        "2020-01-02,,,,,": None,
        "2020-02-29 23:59,-1.,1e-5,0,1E+10,-5": None,
        "2020-01-02 12020-01-09 16:00:00,7,9,.25,8.5,340": "stamp",
        "2020-01,7,9,.25,8.5,1": "stamp",
        "2021-02-29,7,9,.25,8.5,1": "stamp",
        "2020-01-02 24:00,7,9,.25,8.5,1": "stamp",
        "2020-01-02T10:00,7,9,.25,8.5,1": "stamp",
        "timestamp,open,high,low,close,volume": "stamp",
        "2020-01-02,7,9,.25,8.5": "field_count",
        f"{VALID_LINE},7": "field_count",
        VALID_LINE * 2000: "field_count",
        "2020-01-02,7,9,.25,8.5,340.0": "number",
        "2020-01-02, 1,2,.5,1.5,100": "number",
        "2020-01-02,NaN,2,.5,1.5,100": "number",
        "2020-01-02,1e100,2,.5,1.5,100": "number",
        f"2020-01-02,7,9,.25,8.5,{'9' * 19}": "number",
        f"{VALID_LINE}\x85": "number",
    }
    parsed = payloads.parse_deliveries(lines_table(spark, expected))
    assert [reason for _, reason in rows(parsed, "line_no", "reason")] == list(
        expected.values()
    )


def test_field_count_is_inferred_only_from_payloads_with_ticker(spark):
    lines = lines_table(spark, ["", VALID_LINE], member="B_1.txt")
    for member in ("A.txt", "._A_1.txt", "A_1.csv"):
        lines = lines.union(
            lines_table(spark, ["2020-01-02,7,9,.25,8.5"], member=member)
        )
    assert rows(payloads.parse_deliveries(lines), "member", "reason") == [
        ("A.txt", "no_ticker"),
        ("B_1.txt", None),
    ]


@pytest.mark.parametrize(
    ("tail", "expected"), [("", (None, None)), (",7", (7, None)), (",7,8", (7, 8))]
)
def test_missing_fields_are_null(spark, tail, expected):
    parsed = payloads.parse_deliveries(
        lines_table(spark, [f"2020-01-02,7,9,.25,8.5{tail}"])
    )
    assert rows(parsed.filter("reason IS NULL"), "volume", "open_interest") == [
        expected
    ]


def test_timestamps_are_converted_to_utc(spark):
    expected = {
        "2024-01-02": "2024-01-02 05:00",
        "2024-01-02 09:30": "2024-01-02 14:30",
        "2024-03-10 02:30": "2024-03-10 07:30",
        "2024-03-31 02:30": "2024-03-31 06:30",
        "2024-07-01 09:30:15": "2024-07-01 13:30:15",
        "2024-11-03 00:59": "2024-11-03 04:59",
        "2024-11-03 01:30": "2024-11-03 06:30",
    }
    lines = [f"{raw_ts},1,1,1,1" for raw_ts in expected]
    stock_df = payloads.parse_deliveries(lines_table(spark, lines))
    crypto_df = payloads.parse_deliveries(lines_table(spark, lines, "crypto"))
    assert rows(stock_df, "ts") == [utc(utc_ts) for utc_ts in expected.values()]
    assert rows(crypto_df, "ts") == [utc(raw_ts) for raw_ts in expected]


def test_dst_transitions_follow_historical_rules(spark):
    timestamps = [
        "2005-10-30 01:00",
        "2005-11-06 01:00",
        "2024-03-10 02:30",
        "2024-03-10 03:30",
        "2024-11-03 01:59:59",
        "2024-11-03 01:59:59",
        "2024-11-03 02:00",
    ]
    transitions_df = payloads.find_dst_transition_lines(lines_table(spark, timestamps))
    assert rows(transitions_df, "line_no", "kind", "lines_at_instant") == [
        (1, "repeated", 1),
        (3, "skipped", 2),
        (5, "repeated", 2),
        (6, "repeated", 2),
    ]


def test_request_validation(spark):
    cases = [
        ({"ticker_range": "q"}, "ok"),
        ({"period": None}, "no_period"),
        ({"timeframe": "5min"}, "unadjusted_timeframe"),
        ({"kind": "delisted", "timeframe": "1hour"}, "unadjusted_timeframe"),
        ({"kind": "contracts", "asset_type": "futures", "period": None}, "ok"),
        ({"ticker_range": None}, "letter_missing"),
        ({"period": "week"}, "letter_not_allowed"),
        ({"asset_type": "fx"}, "letter_not_allowed"),
        ({"ticker_range": "AB"}, "bad_letter"),
        ({"ticker_range": "é"}, "bad_letter"),
        (
            {"period": "day", "ticker_range": None, "adjustment": "adj_split"},
            "restated_increment",
        ),
    ]
    requests = [
        archive(archive_id, b"", **fields)
        for archive_id, (fields, _) in enumerate(cases)
    ]
    validated_df = spark.createDataFrame(requests, REQUEST_SCHEMA).withColumn(
        "verdict", request_verdict()
    )
    assert rows(validated_df, "archive_id", "verdict") == [
        (archive_id, case[1]) for archive_id, case in enumerate(cases)
    ]
