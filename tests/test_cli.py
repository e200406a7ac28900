from __future__ import annotations

from decimal import Decimal

import pytest

from shelfload import Field, ForeignKey, Table, Warehouse
from shelfload.cli import main
from shelfload.plans.refresh import VIOLATIONS_REPORT
from tests.support import assert_rows_equal, write_files

FEES = (Table("fees", (Field.text("code", 3), Field.amount("fee")), ("code",)),)
BILLING = (
    *FEES,
    Table(
        "bills",
        (Field.text("no"), Field.text("code")),
        ("no",),
        (ForeignKey(("code",), *FEES),),
    ),
)
TABLES_ARGS = ["--tables", f"{__name__}:FEES"]


def test_clean_stage_and_refresh_run_as_separate_commands(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "in", {"fees.csv": "code,fee\n007,1.5\n8,NULL\n"})
    warehouse = str(tmp_path / "out")
    assert main(["clean", folder, warehouse, *TABLES_ARGS, "--keep-text", "code"]) == 0
    cleaned_folder = (
        capsys.readouterr().out.splitlines()[0].removeprefix("Cleaned files: ")
    )
    assert main(["stage", cleaned_folder, warehouse]) == 0
    assert main(["profile", warehouse]) == 0
    assert main(["refresh", warehouse, *TABLES_ARGS]) == 0
    assert main(["show", f"{warehouse}/final", "fees"]) == 0
    assert "| 007|1.50|" in capsys.readouterr().out


def test_rejected_load_exits_with_code_1_and_violations_can_be_inspected_and_quarantined(
    spark, tmp_path, caplog
):
    folder = write_files(tmp_path / "in", {"fees.csv": "code,fee\nlong,1\nok,2\n"})
    warehouse = str(tmp_path / "out")
    assert main(["load", folder, warehouse, *TABLES_ARGS]) == 1
    assert "1 rows break the length limit on fees.code, such as 'long'" in caplog.text
    violations_df = Warehouse(spark, warehouse).reports.read(VIOLATIONS_REPORT)
    assert_rows_equal(violations_df, ("fees", "code", "length", None, 1, 1, "long"))
    assert (
        main(
            [
                "check",
                warehouse,
                "lengths",
                *TABLES_ARGS,
                "--output",
                str(tmp_path / "lengths"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lengths")), ("fees", "code", 3, 1, 4)
    )
    assert main(["refresh", warehouse, *TABLES_ARGS, "--quarantine"]) == 0
    assert_rows_equal(
        Warehouse(spark, warehouse).final.read("fees"), ("ok", Decimal(2))
    )


def test_loose_keys_and_late_arriving_parents_resolve_orphans(spark, tmp_path):
    first_folder = write_files(
        tmp_path / "first",
        {"fees.csv": "code,fee\nA,1\n", "bills.csv": "no,code\n1,a \n2,b\n"},
    )
    warehouse = str(tmp_path / "out")
    options = ["--tables", f"{__name__}:BILLING", "--loose-keys", "bills.code"]
    assert (
        main(["stage", first_folder, warehouse])
        == main(["refresh", warehouse, "--quarantine", *options])
        == 0
    )
    assert (
        main(
            [
                "stage",
                write_files(tmp_path / "later", {"fees.csv": "code,fee\nB,2\n"}),
                warehouse,
            ]
        )
        == 0
    )
    assert main(["release", warehouse, "fees", *options]) == 0
    assert_rows_equal(
        Warehouse(spark, warehouse).final.read("bills"), ("1", "A"), ("2", "B")
    )


def test_inspect_profiles_folder_and_clean_parses_timestamps(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "in", {"t.csv": "at\n1/5/2024 9:30\nbad,record\n"})
    assert main(["inspect", folder, "--output", str(tmp_path / "seen")]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "seen")),
        ("t.csv", 1, 1, 1, "1/5/2024 9:30", *[None] * 4, 13, 50),
    )
    clean_args = [
        "clean",
        folder,
        str(tmp_path / "out"),
        "--time-layout",
        "at=dd.MM.yyyy",
    ]
    assert main(clean_args) == 1
    assert main([*clean_args, "--time-layout", "at=M/d/yyyy H:mm"]) == 0
    assert "timestamp_ntz" in capsys.readouterr().out


def test_invalid_utf8_file_is_rejected_with_one_line_error(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "in", {"fees.csv": ""})
    warehouse = str(tmp_path / "out")
    (tmp_path / "in/fees.csv").write_bytes("code,fee\nü,1\n".encode("latin-1"))
    assert main(["encoding", folder, warehouse]) == 1
    with pytest.raises(SystemExit, match="1"):
        main(["load", folder, warehouse, *TABLES_ARGS])
    captured = capsys.readouterr()
    assert "FC2C31" in captured.out and captured.err.startswith(
        "shelfload: there are bytes that are not UTF-8"
    )


def test_builtin_job_is_listed_and_writes_output(spark, sample_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "row_counts" in capsys.readouterr().out
    assert (
        main(["run", "row_counts", sample_dir, "--output", str(tmp_path / "counts")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 6


def test_read_only_job_rejects_target_option(sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "row_counts", sample_dir, "--target", str(tmp_path)])


@pytest.mark.parametrize(
    "command, complaint", [("stage", "there is no folder"), ("show", "no table")]
)
def test_missing_input_is_reported_in_one_line(
    spark, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main([command, str(tmp_path / "nowhere"), str(tmp_path / "out")])
    assert capsys.readouterr().err.startswith(f"shelfload: {complaint}")
