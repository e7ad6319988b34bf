"""Command line: run one job or a full report set over a folder of tables.

    python -m settlekit list
    python -m settlekit job us_order_import --tables /data/settlements --out /data/out/import
    python -m settlekit reports --profile CA --tables /data/settlements --out /data/out/ca \\
        [--start 2025-01-01 --end 2025-03-31]
    python -m settlekit reports --profile CA --out /data/out/ca --settlements /data/in/ca/*.txt \\
        --sku-map map.csv --landed-costs landed.csv --fallback-costs costs.csv --tax-report tax.csv

``job`` writes the job's result as Parquet (partitioned by month when it
has a month column); ``reports`` writes every report of the account, one
folder each, from Parquet tables or from delivered files. Folders that are
written must be new. Without ``--out``, ``job`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from settlekit.plans import jobs
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "root")):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="settlekit", description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    j = sub.add_parser("job", help="run one job")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out")
    r = sub.add_parser("reports", help="build and write an account's report set")
    r.add_argument("--profile", choices=["US", "CA"], required=True)
    r.add_argument("--tables", help="folder of Parquet tables; else name the files")
    r.add_argument("--settlements", nargs="+", help="settlement reports below a us or ca folder")
    for sheet in ("sku-map", "landed-costs", "fallback-costs", "tax-report"):
        r.add_argument(f"--{sheet}", help="CSV export")
    r.add_argument("--out", required=True)
    r.add_argument("--start", type=dt.date.fromisoformat)
    r.add_argument("--end", type=dt.date.fromisoformat)
    args = ap.parse_args(argv)
    if args.cmd == "reports" and not args.tables:
        needed = ["settlements", "sku_map", "landed_costs", "fallback_costs"] + ["tax_report"] * (args.profile == "CA")
        if missing := [n for n in needed if not getattr(args, n)]:
            ap.error("without --tables, also needed: " + ", ".join("--" + n.replace("_", "-") for n in missing))

    if args.cmd == "list":
        print("\n".join(sorted(_jobs())))
        return 0
    spark = SparkSession.builder.appName("settlekit").getOrCreate()
    from settlekit.session import DEFAULTS
    for key, value in DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    if args.cmd == "job":
        df = _jobs()[args.name](spark, args.tables)
        if args.out:
            from settlekit.sources.writers import write_table
            write_table(df, args.out, ("month",) if "month" in df.columns else ())
        else:
            df.show(20, truncate=False)
        return 0
    from settlekit.plans import reports
    from settlekit.profiles import DateRange
    from settlekit.sources.files import open_files
    from settlekit.sources.tables import open_tables
    t = open_tables(spark, args.tables) if args.tables else open_files(
        spark, args.settlements, args.sku_map, args.landed_costs, args.fallback_costs, args.tax_report)
    paths = reports.write(reports.build_reports(t, args.profile, DateRange(args.start, args.end)), args.out)
    print("\n".join(f"{k}\t{v}" for k, v in paths.items()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
