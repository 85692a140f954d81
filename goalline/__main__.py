"""Command line: ``python -m goalline <command> ...``.

``refresh`` runs the scheduled refresh (load, rebuild, rules, publish) over the landing
tables, ``files`` the same over landed JSON files, and ``strict`` one run for each
competition. All exit with status 1 when a data rule fails or a competition had to be
stopped; marts are then written, but not published.
"""

from __future__ import annotations

import argparse
import logging
import sys

from goalline.plans import competitions, refresh
from goalline.session import build_session
from goalline.sources import tables
from goalline.sources.store import load_editions


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="goalline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="load, rebuild the marts, check the rules, publish")
    run.add_argument("data_root", help="folder with edition_docs.parquet and edition_catalog.parquet")
    run.add_argument("work_root", help="shared folder for the raw layer, quarantine and marts")
    run.add_argument("--target", default=None, help="where to publish the marts")
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    files = sub.add_parser("files", help="the same from JSON files named <year>/<edition_id>.json")
    files.add_argument("pattern", help="glob of the files")
    strict = sub.add_parser("strict", help="refresh each competition up to its first unavailable edition")
    for command in (files, strict):
        command.add_argument("data_root", help="folder with edition_catalog.parquet, for strict also edition_docs.parquet")
        command.add_argument("work_root", help="shared folder for the raw layer, quarantine and marts")
        command.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    files.add_argument("--target", default=None, help="where to publish the marts")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = build_session(args.master)
    try:
        if args.command == "refresh":
            refresh.daily_refresh(spark, args.data_root, args.work_root, args.target, raise_on_failure=True)
            return 0
        catalog = tables.read_edition_catalog(spark, args.data_root)
        if args.command == "files":
            refresh.refresh_from_files(spark, args.pattern, catalog, args.work_root, args.target, raise_on_failure=True)
        else:
            editions = load_editions(spark, tables.read_edition_docs(spark, args.data_root), f"{args.work_root}/editions")
            competitions.strict_refresh(spark, editions, catalog, f"{args.work_root}/competitions", raise_on_stop=True)
    except (refresh.QualityGateError, competitions.StoppedCompetitions) as exc:
        logging.error("refresh stopped: %s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
