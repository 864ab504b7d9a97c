"""Tests that ingestion skips unnecessary staging and validation. Malformed inputs are synthetic."""

from pyspark.sql.functions import col, lit

from barloom import file_archives
from barloom.ingest import logs
from barloom.model import VALUE_COLUMNS
from barloom.sources import payloads
from barloom.store.staging import StagingArea
from tests.builders import archive, archives_table, payload, rows
from tests.compare import assert_same_rows
from tests.stores import assert_metadata_matches_bars


def test_valid_payloads_are_not_staged_when_rejected_or_superseded(
    spark, store, monkeypatch
):
    staged_keys, original_hold = [], StagingArea.hold

    def stage_and_record_keys(staging, table):
        staged_df = original_hold(staging, table)
        staged_keys.extend(dict.fromkeys(rows(staged_df, "delivery_id", "ticker")))
        return staged_df

    short_payload = payload("2020-01-01", 2)
    long_payload = payload("2020-01-01", 3)
    archives = [
        archive(1, {"AA_1.txt": short_payload, "AB_1.txt": short_payload}),
        archive(2, {"AA_1.txt": short_payload, "AA_2.txt": long_payload}),
        archive(3, {"AA_1.txt": short_payload, "AC_1.txt": long_payload}),
        archive(4, {"AB_1.txt": long_payload, "AD_1.txt": f"{short_payload}2020-01-0"}),
        archive(
            5, {"AB_1.txt": long_payload, "nameless.txt": payload("2020-01-01", 1)}
        ),
    ]
    monkeypatch.setattr(StagingArea, "hold", stage_and_record_keys)
    outcomes = file_archives(store, archives_table(spark, archives))

    assert staged_keys == [(1, "AB"), (2, "AA"), (4, "AD"), (5, None)]
    assert [outcome for _, outcome in rows(outcomes, "archive_id", "outcome")] == [
        "filed",
        "filed",
        "conflict",
        "damaged",
        "damaged",
    ]
    assert rows(logs.damaged_lines(store), "delivery_id", "line_no", "reason") == [
        (4, 3, "field_count"),
        (5, 1, "no_ticker"),
    ]
    assert rows(store.catalog(), "ticker", "rows", "delivery_id") == [
        ("AA", 5, 2),
        ("AB", 2, 1),
    ]
    assert_metadata_matches_bars(store)


def test_stopping_at_rejection_keeps_series_a_later_archive_would_supersede(
    spark, store
):
    archives = [
        archive(1, {"AA_1.txt": payload("2020-01-01", 2)}),
        archive(2, b"no zip"),
        archive(3, {"AA_1.txt": payload("2020-01-01", 3)}),
    ]
    outcomes = file_archives(
        store, archives_table(spark, archives), stop_at_refusal=True
    )
    assert rows(outcomes, "archive_id", "outcome") == [
        (1, "filed"),
        (2, "unreadable"),
        (3, "not_reached"),
    ]
    assert rows(store.catalog(), "ticker", "rows", "delivery_id") == [("AA", 2, 1)]
    assert_metadata_matches_bars(store)


def test_block_fast_path_matches_line_by_line_validation(spark):
    valid_lines = [
        "2000-02-29 23:59:50,1.5,-2,3.,",
        "2020-01-01,1,2,3,4,5",
        "2020-01-01 19:00,,,,,,6",
    ]
    valid_lines.append("2020-01-01,1,2,3,4," + "9" * 18)
    archives = []
    for archive_id, line in enumerate(valid_lines):
        variants = {
            line[:pos] + replacement + line[pos + num_deleted :]
            for pos in range(len(line) + 1)
            for num_deleted in (0, 1)
            for replacement in ("", *"0469-+.,: e\t\n\u0663\u2028")
        }
        texts = [line, *(f"{line}\r\n\r\n{variant}" for variant in sorted(variants))]
        archives.append(
            archive(
                archive_id, {f"AA_{n:04}.txt": text for n, text in enumerate(texts)}
            )
        )
    blocks = payloads.read_payload_blocks(
        archives_table(spark, archives), ["archive_id"]
    )
    blocks = blocks.withColumn("name", col("member"))

    assert rows(blocks.filter("member = 'AA_0000.txt'"), "plain") == [True] * len(
        valid_lines
    )
    columns = ["archive_id", "name", "line_no", "reason", "ts", *VALUE_COLUMNS]
    line_by_line = payloads.parse_blocks(blocks.withColumn("plain", lit(False)))
    assert_same_rows(
        payloads.parse_blocks(blocks).select(columns), line_by_line.select(columns)
    )
