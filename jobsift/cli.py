"""Command line: the analyse and scrape commands, and any job by name.

    python -m jobsift analyse "machine learning" --tables /data/postings --out /out/report
    python -m jobsift scrape --tables /data/postings --work /shared/scrape-2026-10
    python -m jobsift run degree_classify --tables /data/postings --out /out/labels

Results are written as Parquet to ``--out`` (a new folder); the Spark settings come from the
environment (spark-submit, or a local session with the recommended settings).
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobsift.models import degree_model, relevance_model
from jobsift.plans import analyse, enrich, ingest, locations, overview, scrape, steps
from jobsift.session import build_session
from jobsift.sources.snapshots import write_table
from jobsift.streaming import counts_stream, enrich_stream, errors_stream, ingest_stream

MODULES = [analyse, enrich, ingest, locations, overview, scrape, steps,
           degree_model, relevance_model, counts_stream, enrich_stream, errors_stream, ingest_stream]


def job_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of (spark, tables folder), by name."""
    catalog = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "base_dir") and returns in ("DataFrame", DataFrame):
                    catalog[name] = fn
    return catalog


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="jobsift", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("analyse", help="degree-by-metro bar dataset and map datasets for one search title")
    a.add_argument("title")
    a.add_argument("--tables", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--radius", type=float, default=1.0)
    s = sub.add_parser("scrape", help="merge every landed run in request order, then label pending postings")
    s.add_argument("--tables", required=True)
    s.add_argument("--work", required=True)
    s.add_argument("--title", help="merge only the searches for this title")
    s.add_argument("--location", action="append", help="merge only the searches in this location; may be repeated")
    r = sub.add_parser("run", help="run one job by name and write its result")
    r.add_argument("job", choices=sorted(job_catalog()))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    parser.add_argument("--verbose", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.DEBUG if args.verbose else logging.INFO)
    spark = spark or build_session("jobsift")

    if args.command == "analyse":
        result = analyse.degree_report(spark, args.tables, args.title, args.radius, out_dir=f"{args.out}/maps")
        write_table(result, f"{args.out}/bars")
    elif args.command == "scrape":
        result = scrape.scrape_task(spark, args.tables, args.work, args.title, args.location)
    else:
        result = job_catalog()[args.job](spark, args.tables)
        write_table(result, args.out)
    return result
