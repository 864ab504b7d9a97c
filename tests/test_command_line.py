"""End-to-end CLI tests, from a zip in the landing directory to a Parquet extract."""

import json

import pytest

from barloom import BarStore
from barloom.cli import main
from barloom.jobs import discover_queries
from barloom.model import SERIES_KEYS
from tests.builders import bars_table, daily, payload, rows, build_zip
from tests.compare import assert_same_rows

FX_REQUEST = "kind=bars/asset_type=fx/adjustment=UNADJUSTED/timeframe=1day/period=full"


def test_jobs_lists_names_and_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_executes_job_by_name(spark, data_dir, capsys):
    main(["run", "bar_census", data_dir])
    assert "with_open_interest" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", data_dir])


def test_ingest_is_idempotent_and_read_exports_bars(spark, store, tmp_path):
    request_dir = tmp_path / "landing" / FX_REQUEST
    request_dir.mkdir(parents=True)
    (request_dir / "1.zip").write_bytes(
        build_zip({"EURUSD_1.txt": payload("2020-01-01", 3)})
    )

    def run_and_read_output(output_name: str, *command: str):
        main([*command, "--output", str(tmp_path / output_name)])
        return spark.read.parquet(str(tmp_path / output_name))

    ingest_command = ("ingest", store.root, str(tmp_path / "landing"))
    assert rows(run_and_read_output("first", *ingest_command), "outcome") == ["filed"]
    assert rows(run_and_read_output("second", *ingest_command), "outcome") == []
    extract_df = run_and_read_output(
        "extract", "read", store.root, "--ticker", "EURUSD", "--start", "2020-01-02"
    )
    assert extract_df.count() == 2


def test_rejected_archive_reports_reason_and_nonzero_exit_code(
    spark, store, tmp_path, capsys
):
    path = tmp_path / "a.zip"
    path.write_bytes(build_zip({"AA_1.txt": payload("2020-01-01", 3)}))
    command = [
        "file",
        store.root,
        str(path),
        "--asset-type",
        "etf",
        "--timeframe",
        "1day",
    ]
    assert main(command) == 1
    assert "letter_missing" in capsys.readouterr().err
    assert main([*command, "--ticker-range", "A"]) == 0
    assert "filed 3 bars of 1 tickers" in capsys.readouterr().out


def test_sweep_from_json_stops_on_rejection_and_resumes(spark, store, tmp_path):
    request_dir = tmp_path / "landing" / FX_REQUEST
    request_dir.mkdir(parents=True)
    # Simulate an error response that was saved in place of a zip.
    (request_dir / "1.zip").write_bytes(b"Too many requests")
    (request_dir / "2.zip").write_bytes(
        build_zip({"EURUSD_1.txt": payload("2020-01-01", 3)})
    )
    bundle = {"bundle_id": 1, "asset_type": "fx", "last_update": "2020-01-03"}
    (tmp_path / "bundles.json").write_text(json.dumps([bundle]))

    paths = [store.root, str(tmp_path / "landing"), str(tmp_path / "bundles.json")]
    command = ["sweep", *paths, "--name", "nightly", "--stop-at-refusal"]
    assert [main(command), main(command)] == [1, 0]
    assert rows(store.catalog(), "ticker", "rows") == [("EURUSD", 3)]


def test_sweep_fails_until_requested_reference_table_is_available(
    store, tmp_path, capsys
):
    splits_dir = tmp_path / "landing/kind=splits/asset_type=stock"
    splits_dir.mkdir(parents=True)
    bundle = {"bundle_id": 1, "asset_type": "stock", "last_update": "2020-01-03"}
    (tmp_path / "bundles.json").write_text(
        json.dumps([{**bundle, "include_splits": True}])
    )
    paths = [store.root, str(tmp_path / "landing"), str(tmp_path / "bundles.json")]

    assert main(["sweep", *paths, "--name", "nightly"]) == 1
    assert "stock splits (absent)" in capsys.readouterr().err
    (splits_dir / "2020-01-03.zip").write_bytes(build_zip({"AA.txt": "2020-01-02,2"}))
    assert main(["sweep", *paths, "--name", "nightly"]) == 0
    assert rows(store.splits(), "ticker", "ratio") == [("AA", 2)]


@pytest.mark.parametrize("folders", [None, SERIES_KEYS])
def test_import_reads_unpartitioned_and_partitioned_parquet(
    spark, store, tmp_path, folders
):
    bars = daily("2020-01-01", [1, 2], ticker="007")
    source_dir = tmp_path / "elsewhere"
    bars_table(spark, bars).write.parquet(str(source_dir), partitionBy=folders)
    if folders:
        spark.range(1).write.parquet(
            str(source_dir / "asset_type=stock" / "another_table")
        )
    main(["import", store.root, str(source_dir)])
    assert_same_rows(store.bars(), bars)


def test_load_and_show_listing(spark, store, tmp_path, capsys):
    path = tmp_path / "listing.txt"
    path.write_text("AA,Made Up Co,2001-01-01,2020-01-01\n")
    main(["load", store.root, str(path), "--asset-type", "stock", "--kind", "listing"])
    main(["show", store.root, "listings"])
    stdout = capsys.readouterr().out
    assert "loaded 1 rows" in stdout and "Made Up Co" in stdout


def test_clean_sync_and_compact_store(spark, store, tmp_path, capsys):
    store.import_bars(bars_table(spark, daily("2020-01-01", [1, None])))
    clean_store, backup_store = (
        BarStore(spark, str(tmp_path / name)) for name in ("clean", "backup")
    )
    for expected, *command in (
        ("null_price", "clean", clean_store.root, store.root),
        ("added", "sync", backup_store.root, clean_store.root, "--dry-run"),
        ("added", "sync", backup_store.root, clean_store.root, "--by-period"),
        ("files_before", "compact", backup_store.root),
    ):
        assert main(command) == 0 and expected in capsys.readouterr().out
    assert backup_store.by_period and rows(backup_store.bars(), "close") == [1]


def test_peek_reads_landed_zip_without_ingesting(spark, tmp_path, capsys):
    (tmp_path / FX_REQUEST).mkdir(parents=True)
    members = {
        f"{pair}_1.txt": payload("2020-01-01", 1) for pair in ("EURUSD", "USDJPY")
    }
    (tmp_path / FX_REQUEST / "1.zip").write_bytes(build_zip(members))
    main(["peek", str(tmp_path), "--where", "ticker = 'USDJPY'"])
    stdout = capsys.readouterr().out
    assert "USDJPY" in stdout and "EURUSD" not in stdout
