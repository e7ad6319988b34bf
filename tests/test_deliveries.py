"""Re-delivered files replace all that they had before, and reports run from
delivered text files alone. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

import golden
from settlekit.functions.text import account_of
from settlekit.operators import ingest, orders, redelivery
from settlekit.plans import jobs, reports
from settlekit.session import run_folder
from settlekit.sources import files
from settlekit.sources.tables import RAW_LINE_SCHEMA, REPORT_COLUMNS
from settlekit.sources.writers import read_files, read_if_present
from settlekit.streaming import jobs as streams
from settlekit.streaming.deliveries import LineStore


def lines(spark, change=None):
    rows = golden.ledger_rows("US")
    if change:
        rows = change(rows)
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def corrected(rows):
    """Another month for one line, another amount, and a date put right."""
    rows[1]["posted_date"], rows[2]["amount"], rows[-1]["posted_date"] = "2025-03-01", "-21.00", "2025-02-03"
    return rows


def test_a_corrected_file_leaves_no_old_line(spark):
    out = run_folder(spark, "ledger-test")
    paths = ingest.ingest(lines(spark), out)
    assert read_files(spark, paths["quarantine"]).count() == 1
    ingest.ingest(lines(spark, corrected), out)
    got = sorted(ingest.read_ledger(spark, paths["ledger"]).collect())
    assert got == sorted(ingest.typed_ledger(lines(spark, corrected)).collect()) and len(got) == 14
    assert read_files(spark, paths["quarantine"]).count() == 0
    ingest.ingest(lines(spark, lambda rows: rows[:1]), out)
    assert ingest.read_ledger(spark, paths["ledger"]).count() == 0


def test_a_file_that_comes_back_empty_loses_its_lines(spark):
    out, schema = run_folder(spark, "merge-test"), "arrival_id long, source_file string, received_at timestamp"
    name = golden.ledger_rows("US")[0]["source_file"]
    arrival = lambda n: spark.sql(f"select {n}L, '{name}', timestamp'2025-03-0{n} 00:00:00'").toDF(
        *[c.split()[0] for c in schema.split(", ")])
    paths = redelivery.merge_arrivals(spark, lines(spark), arrival(1), out)
    assert redelivery.read_merged(spark, paths["ledger"]).count() == 14
    redelivery.merge_arrivals(spark, lines(spark, lambda rows: rows[:1]), arrival(2), out)
    assert redelivery.read_merged(spark, paths["ledger"]).count() == 0


def test_a_streamed_correction_replaces_the_line(spark):
    store = LineStore(run_folder(spark, "lines-test"))
    store.replace(store.current(spark, lines(spark)))
    now = store.current(spark, lines(spark, lambda rows: corrected(rows)[2:3]))
    assert now.count() == 15 and now.where("line_no = 3").first()["amount"] == "-21.00"


def summed(rows):
    return rows.where("month = '202501' and amount_type = 'Promotion' and transaction_type = 'Order'").agg({"amount": "sum"})


@pytest.mark.parametrize("run, amount, want", [
    (streams.run_monthly_summary, summed, "-21.00"),
    (streams.run_ledger_load, lambda rows: rows.where("amount_type = 'Promotion'").select("amount"), "-21.00"),
    (lambda spark, inbox, out: streams.run_details_upsert(spark, inbox, out, golden.sku_map(spark)),
     lambda rows: rows.where("order_id = 'A'").select("total_amount"), "89.00"),
    (streams.run_reconciliation, lambda rows: rows.select("line_total"), "139.25"),
])
def test_a_backlog_is_taken_in_at_once_and_its_last_version_counts(spark, run, amount, want):
    inbox, out = tempfile.mkdtemp(prefix="settlekit-test-"), run_folder(spark, "backlog-test")
    promotion = lambda rows: [{**r, "amount": "-21.00"} if r["amount_type"] == "Promotion" else r for r in rows]
    for i, delivered in enumerate([lines(spark), lines(spark), lines(spark, promotion)]):
        path = os.path.join(inbox, f"{2 - i}")
        delivered.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i,) * 2)
    assert str(amount(run(spark, inbox, out)).first()[0]) == want
    commits = os.listdir(os.path.join(out.removeprefix("file:"), "checkpoint", "commits"))
    assert [c for c in commits if c.isdigit()] == ["0"]


def test_only_a_missing_table_counts_as_empty(spark):
    folder = tempfile.mkdtemp(prefix="settlekit-test-")
    assert read_if_present(spark, os.path.join(folder, "none")) is None
    with open(os.path.join(folder, "part.parquet"), "w") as f:
        f.write("this is no Parquet file")
    with pytest.raises(Exception) as failed:
        read_if_present(spark, folder)
    assert not isinstance(failed.value, AnalysisException) or failed.value.getCondition() != "PATH_NOT_FOUND"


def test_accounts_by_any_folder_above(spark):
    paths = ["a/us/x.txt", "us/2025/x.txt", "/d/ca/2025/01/x.txt", "us/ca/x.txt", "bus/x.txt", "us.txt"]
    got = spark.createDataFrame([(p,) for p in paths], "p string").select(account_of("p")).collect()
    assert [r[0] for r in got] == ["US", "US", "CA", "CA", None, None]


def test_tax_rates_keep_their_digits(spark):
    got = orders.flat_rate_tax_estimate(lines(spark), product_rate="0.0825").where("line_no = 2").first()
    assert str(got["product_tax"]) == "8.250"


def test_a_large_ledger_is_dealt_to_more_tasks(spark, monkeypatch):
    few = orders.transaction_ledger(lines(spark))
    monkeypatch.setattr(orders, "LINES_PER_TASK", 1)
    many = orders.transaction_ledger(lines(spark))
    assert many.rdd.getNumPartitions() == len(golden.ledger_rows("US")) > few.rdd.getNumPartitions()
    assert sorted(many.collect(), key=str) == sorted(few.collect(), key=str)


def write(folder, name, header, rows, sep=","):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.writelines(sep.join("" if x is None else str(x) for x in r) + "\n" for r in [header, *rows])
    return path


def test_columns_are_found_once_per_file(spark, capsys):
    ledger = write(tempfile.mkdtemp(prefix="settlekit-test-"), "us/a.txt", [c.replace("_", "-") for c in REPORT_COLUMNS],
                   [[r[c] for c in REPORT_COLUMNS] for r in golden.ledger_rows("US")], "\t")
    found = files.read_settlement_files(spark, ledger)
    found.explain()
    assert "array_position" not in capsys.readouterr().out and found.count() == len(golden.ledger_rows("US"))


@pytest.mark.parametrize("account", ["US", "CA"])
def test_reports_from_files_equal_those_from_tables(spark, account, capsys):
    folder = tempfile.mkdtemp(prefix="settlekit-test-")
    extra = [f"extra-{i}" for i in range(80)]  # far more columns than a report needs
    rows = [[r[c] for c in REPORT_COLUMNS] for r in golden.ledger_rows(account)]
    ledger = write(folder, f"{account.lower()}/2025/a.txt", extra + [c.replace("_", "-") for c in REPORT_COLUMNS],
                   [[""] * 80 + r for r in rows], "\t")
    sheets = {"sku_map": golden.sku_map(spark), "landed_costs": golden.cost_sheet(spark, [("M1", "2.50", 1), ("M3", "x", 2)]),
              "fallback_costs": golden.cost_sheet(spark, [("M3", "4.00", 1)]), "tax_report": golden.tax_report(spark)}
    paths = {n: write(folder, f"{n}.csv", [c.replace("_", " ").title() for c in df.columns if c != "row_no"],
                      [r[:-1] for r in df.orderBy("row_no").collect()]) for n, df in sheets.items()}
    t = files.open_files(spark, ledger, **paths)
    t.settlement_lines.explain()
    assert "Join" not in capsys.readouterr().out  # read once, not for every report
    built = reports.build_reports(t, account)
    tables = files.Tables(spark, "", {"settlement_lines": golden.ledger(spark, account), **sheets})
    for name, want in reports.build_reports(tables, account).items():
        got = built[name]
        cols = [c for c in want.columns if c != "source_file"]
        assert want.count() and sorted(map(str, got.select(cols).collect())) == sorted(map(str, want.select(cols).collect())), name
        assert "month" in cols
    imported = jobs.imports.order_import_rows(built["order_import"]).orderBy("position").collect()
    for month in {r["month"] for r in imported}:
        flags = [r["is_shipping"] for r in imported if r["month"] == month]
        assert flags == sorted(flags)
    assert [r["position"] for r in imported] == list(range(1, len(imported) + 1))
