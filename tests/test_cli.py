"""The command line runs reports and validation in the current session."""

from tests.builders import write_ten_rows
from tripmart.__main__ import main


def test_report_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "q1")
    main(["report", "avg_monthly_total", "--tables", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_validate_and_refresh(spark, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    write_ten_rows(spark, landing)
    main(["validate", "--landing", landing, "--month-range", "2023-03,2023-05", "--feeds", "green"])
    shown = capsys.readouterr().out
    assert "missing" in shown and "ok" in shown
    from tripmart.sources.workspace import scratch_database

    db = scratch_database(spark, "cli")
    main(["refresh", "--landing", landing, "--database", db])
    assert spark.table(f"{db}.silver_unified_trips").count() == 10
    capsys.readouterr()
    main(["reconcile", "--database", db])
    shown = capsys.readouterr().out
    assert "true" in shown and "false" not in shown
    main(["reload", "--landing", landing, "--database", db])
    main(["reconcile", "--database", db, "--contents"])
    main(["runs", "--database", db])
    shown = capsys.readouterr().out
    assert "false" not in shown.split("run_id")[0] and shown.count("COMPLETED") == 2
