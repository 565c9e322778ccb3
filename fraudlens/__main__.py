"""Run one named job over a data folder and print its result.

    python -m fraudlens fraud_summary /data/tables
    python -m fraudlens --list
"""

from __future__ import annotations

import argparse

from fraudlens.plans.catalog import jobs
from fraudlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    catalog = jobs()
    ap = argparse.ArgumentParser(prog="fraudlens", description=__doc__.splitlines()[0])
    ap.add_argument("job", nargs="?", choices=sorted(catalog), metavar="JOB")
    ap.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    ap.add_argument("--rows", type=int, default=50, help="rows to print")
    ap.add_argument("--out", help="write the result here as Parquet instead of printing it")
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        ap.error("give the data folder")
    spark = build_session(f"fraudlens-{args.job}")
    df = catalog[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
