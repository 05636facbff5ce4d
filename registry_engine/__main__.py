"""Run one job from the command line.

    python -m registry_engine JOB DATA_DIR [--output PATH] [--format parquet|csv] [--show N]
                                           [--criteria JSON]

``DATA_DIR`` is a snapshot folder (one ``<table>.parquet`` per table).  With
``--output`` the result is written there (replacing it); jobs that load, export
or follow a stream write their own files there and print their report.
Otherwise the first ``--show`` rows are printed.  ``search_companies`` and
``lead_list`` take ``--criteria``, the fields of ``SearchCriteria`` and
``LeadCriteria``: ``{"legal_name": "padaria", "states": ["SP"], "limit": 100}``.  ``python -m registry_engine --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from registry_engine import jobs
from registry_engine.operators.filters import LeadCriteria, SearchCriteria
from registry_engine.plans import leads, search


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def by_criteria(spark, job: str, data_dir: str, criteria: str):
    """A search or a lead list with the caller's own criteria."""
    given = {k: tuple(v) if isinstance(v, list) else v for k, v in json.loads(criteria).items()}
    snap = jobs.Snapshot(spark, data_dir)
    if job == "search_companies":
        return search.search_companies(snap.empresas, snap.estabelecimentos, SearchCriteria(**given))
    return leads.lead_list(snap.empresas, snap.estabelecimentos, snap.municipios, LeadCriteria(**given))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m registry_engine", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--criteria")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name (see --list) and a snapshot folder")
    if args.criteria and args.job not in ("search_companies", "lead_list"):
        parser.error("only search_companies and lead_list take criteria")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"registry-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    writes = "output_dir" in inspect.signature(job).parameters
    if args.criteria:
        result = by_criteria(spark, args.job, args.data_dir, args.criteria)
    elif writes:
        result = job(spark, args.data_dir, args.output)
    else:
        result = job(spark, args.data_dir)
    if args.output and not writes:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").option("sep", ";").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
