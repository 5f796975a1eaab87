"""Command line: ``python -m kasa <command> <data folder> [options]``.

Commands:
  load       clean receipt_lines, replace the sales table and show the three reports
  forecast   forecast the next days from the sales table that load has stored
  refresh    landing-folder workbooks -> sales table -> reports -> forecast
"""

from __future__ import annotations

import argparse
import logging

from kasa.plans import forecasting, landing, loading
from kasa.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kasa", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load", "forecast", "refresh"])
    parser.add_argument("folder", help="folder with receipt_lines, sales_archive and workbooks tables")
    parser.add_argument("--sales", default=None, help="path of the sales table; default: sales in the data folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session("kasa", args.master)
    table = args.sales or f"{args.folder.rstrip('/')}/sales"
    if args.command == "load":
        loading.build_sales_database(spark, args.folder, table)
    elif args.command == "forecast":
        forecasting.forecast_report(spark, table)
    else:
        landing.end_to_end_refresh(spark, args.folder, show=True).orderBy("Date").show()


if __name__ == "__main__":
    main()
