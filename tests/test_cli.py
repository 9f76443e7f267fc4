"""Test the command-line interface."""

import csv
from pathlib import Path

import pytest

from matwarden import cli
from matwarden.jobs import discover_jobs
from matwarden.sources.store import Store
from tests.support import collect_rows, query_spec_rows
from tests.workbook_files import build_workbook


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_report_is_written_to_printed_path(run, small, tmp_path, capsys):
    assert (
        run("top_audit_materials", small, tmp_path, "--k", 3, "--file-format", "csv")
        == 0
    )
    _, report_dir = capsys.readouterr().out.split()
    (csv_file,) = Path(report_dir).glob("*.csv")
    written_materials = [
        row["material"] for row in csv.DictReader(csv_file.read_text().splitlines())
    ]
    material_by_rank = {
        row["place"]: row["material"]
        for row in query_spec_rows(small, "top_audit_materials")
    }
    assert written_materials == [
        material_by_rank[1],
        material_by_rank[2],
        material_by_rank[3],
    ]


def test_rename_option_maps_sheet_and_header_names(run, spark, tmp_path):
    status_headers = ["X-distr.chain status", "Plant-Sp.Matl Status", "Sales status"]
    sheets = {
        "Report": [
            ["Material", "Plant", "Product line", *status_headers],
            [7, 1000, "L1", 51, 51, 51],
        ],
        "Prices": [
            ["Material Number", "Text Material", "Amount (Currency)"],
            [7, "Valve", 2.5],
        ],
        "Autoreplacement": [["Material Entered", "New Material number"], [7, 7]],
        "PL_Plant": [[None, 1000], ["L1", "x"]],
        "Stat_cross_ref": [[None, 51], [51, "x"]],
    }
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "master.xlsx").write_bytes(build_workbook(sheets))
    rename_args = ["--rename", "ZP02=Prices", "--rename", "Chain_Status=Sales_status"]
    assert (
        run(
            "workbook_replacement_audit",
            input_dir / "master.xlsx",
            output_dir,
            *rename_args
        )
        == 0
    )
    report_df = Store(spark, output_dir).read("Autoreplacement")
    assert collect_rows(report_df, "path", "new_description", "action") == [
        ("master.xlsx", "Valve", "OK")
    ]


def test_missing_input_exits_with_error_message(run, tmp_path, capsys):
    assert run("status_audit", tmp_path, tmp_path / "output") == 1
    assert "table statuses is missing" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
