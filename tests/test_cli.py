"""End-to-end CLI tests, from an empty store to a printed report."""

from __future__ import annotations

import pytest

from cropledger.cli import main
from cropledger.tables import DAILY_REPORTS, HARVEST
from tests.builders import (
    drop,
    make_df,
    make_report_filename,
    make_small_workbook,
    values,
)


@pytest.fixture
def run(store, catalogue_folder):
    """Return a function that runs CLI commands against a store with the catalogues loaded."""

    def run_command(command, *args):
        main([command, store.root, *map(str, args)])

    run_command(
        "copy",
        "products",
        "categories",
        "outbound_products",
        "--folder",
        catalogue_folder,
    )
    return run_command


def test_imported_file_appears_in_printed_report(run, tmp_path, capsys):
    drop(tmp_path / "drop" / make_report_filename(), make_small_workbook(7.5))
    run("import", tmp_path / "drop", "--with-reports")
    run("report", "--day", "2016-04-15", "--farm", 1, "--derived-snapshots")
    output = capsys.readouterr().out.replace(" ", "")
    assert "Loaded1workbooks." in output
    assert "|1|1001|carrot|根茎类|7.500|10.500|0.000|0.000|0.000|6.000|" in output


def test_replace_resent_updates_stored_report(run, store, tmp_path):
    drop(
        tmp_path / "drop" / make_report_filename(),
        make_small_workbook(7500),
        modified=1.5e9,
    )
    run("watch", tmp_path / "drop", "--with-reports")
    assert values(store.read(DAILY_REPORTS), "harvest_kg premium_stock") == [
        (7500, 7503)
    ]
    drop(
        tmp_path / "drop" / make_report_filename(),
        make_small_workbook(7.5),
        modified=1.5e9 + 60,
    )
    run("replace-resent", tmp_path / "drop")
    assert values(store.read(DAILY_REPORTS), "harvest_kg premium_stock") == [
        (7.5, 10.5)
    ]


def test_reports_exclude_orphan_facts(run, store, tmp_path, capsys):
    drop(tmp_path / "drop" / make_report_filename(), make_small_workbook(7.5))
    run("import", tmp_path / "drop", "--with-reports")
    orphan_rows = [("orphan", "2016041521", "上海", "1001", 100)]
    with store.transaction() as transaction:
        columns = "upload_id stamp farm product_code harvest_kg"
        transaction.append(HARVEST, make_df(store.spark, HARVEST, orphan_rows, columns))
    run("report", "--day", "2016-04-15", "--derived-snapshots")
    assert "|carrot|根茎类|7.500|" in capsys.readouterr().out.replace(" ", "")
    run("rebuild-reports", "--derived-snapshots", "--days", "2016-04-15")
    assert values(store.read(DAILY_REPORTS), "harvest_kg") == [(7.5,)]


def test_import_fails_without_catalogues(store, tmp_path):
    drop(tmp_path / "drop" / make_report_filename(), make_small_workbook(7.5))
    with pytest.raises(SystemExit, match="lacks products"):
        main(["import", store.root, str(tmp_path / "drop")])
    assert store.current().number == 0


def test_query_writes_full_result_to_output(spark, odd_folder, tmp_path):
    main(
        [
            "query",
            "harvest_serial_dates",
            odd_folder,
            "--output",
            str(tmp_path / "dates"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "dates")).count() == 900


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "stock_replay: Premium stock rebuilt" in capsys.readouterr().out
