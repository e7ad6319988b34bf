"""Filed reports after a later delivery, and readers whose files Spark deals
out anew."""

from __future__ import annotations

import glob
import os

import pytest
from support import data_dir

from settlekit.plans import filed
from settlekit.plans.reports import build_reports
from settlekit.session import run_folder
from settlekit.sources.files import open_files, read_settlement_files
from settlekit.sources.tables import REPORT_COLUMNS, MissingColumns, open_tables


def stored_files(root: str) -> dict[str, float]:
    paths = glob.glob(os.path.join(root.removeprefix("file:"), "*", "delivery=*", "month=*", "*.parquet"))
    return {p: os.path.getmtime(p) for p in paths}


def test_only_changed_months_are_written_anew(spark):
    t, root = open_tables(spark, data_dir("sf0.001")), run_folder(spark, "filed-test")
    now = filed.with_delivery(t, t.table("late_settlement_lines"))
    filed.file_reports(t, "US", root)
    first = stored_files(root)
    changes = filed.refresh_reports(now, "US", root).collect()
    second = stored_files(root)
    assert first.items() <= second.items()
    written = {(p.split(os.sep)[-4], p.split("month=")[1][:6]) for p in set(second) - set(first)}
    assert written == {(r["report"], r["month"]) for r in changes if r["is_rewritten"] and r["current_rows"]}
    built = build_reports(now, "US")
    for name, report in filed.FILED.items():
        kept = filed.stored_report(now, root, name, built[report])
        assert sorted(map(str, kept.collect())) == sorted(map(str, built[report].collect()))
    assert not any(r["is_rewritten"] for r in filed.refresh_reports(now, "US", root).collect())


def test_line_numbers_do_not_depend_on_how_files_are_dealt_out(spark, tmp_path):
    """Small made-up files, read while the number of tasks changes."""
    for name in ("a", "b", "c", "d"):
        (tmp_path / "us").mkdir(exist_ok=True)
        rows = ["\t".join([str(i), *[f"{name}{i}"] * 23]) for i in range(1, 6)]
        (tmp_path / "us" / f"{name}.txt").write_text("\n".join(["\t".join(REPORT_COLUMNS), *rows]) + "\n")
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, 1)
    lines = read_settlement_files(spark, str(tmp_path / "us"))
    try:
        for tasks in (1, 4, 9):
            spark.conf.set(setting, tasks)
            got = lines.select("line_no", "settlement_id", "order_id").collect()
            assert len(got) == 20 and all(r["line_no"] == r["settlement_id"] for r in got)
    finally:
        spark.conf.unset(setting)


def test_a_cost_sheet_file_needs_its_cost_column(spark, tmp_path):
    """A made-up sheet of ten columns has no costs."""
    (tmp_path / "us.txt").write_text("\t".join(REPORT_COLUMNS) + "\n")
    (tmp_path / "map.csv").write_text("channel sku,sku backup\na,b\n")
    (tmp_path / "costs.csv").write_text(",".join(f"c{i}" for i in range(10)) + "\n" + ",".join("0123456789") + "\n")
    with pytest.raises(MissingColumns, match="11 columns"):
        open_files(spark, str(tmp_path / "us.txt"), str(tmp_path / "map.csv"), str(tmp_path / "costs.csv"), str(tmp_path / "costs.csv"))
