"""Run one opslake job from the command line.

    python -m opslake logistics_readiness /data/feeds --out /data/gold/logistics_readiness
    python -m opslake --list

Streaming jobs resume from ``--state`` and can read Kafka with ``--kafka``.
Without ``--out`` the first rows are printed. The job reads the feed tables
(``change_events``, ``mart_upserts``, ``target_requests``) under the given folder.
"""

from __future__ import annotations

import argparse
import sys

from opslake.plans import analytics, cdc, gold, lookups, serving, silver, warehouse
from opslake.session import build_session
from opslake.streaming import jobs as streaming
from opslake.streaming.source import read_kafka_changes

MODULES = [gold, cdc, lookups, silver, serving, warehouse, analytics, streaming]
# Functions of (spark, root, ...) that are building blocks rather than jobs.
HELPERS = {"mart", "silver", "warehouse", "stream_mart", "current_tables", "feed", "unstaged_messages",
           "append_messages", "maintain_tables"}


def available_jobs() -> dict:
    """Job name -> function of (spark, root), from the public functions of the job modules."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "root"):
                continue
            job = name[:-4] if name.endswith("_job") else name
            if job not in HELPERS:
                out[job] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m opslake", description="Run one opslake job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("root", nargs="?", help="folder holding the feed tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--state", help="streaming jobs: folder to resume from and keep state in")
    parser.add_argument("--max-messages", type=int, help="streaming jobs: most messages in a micro-batch")
    parser.add_argument("--kafka", help="streaming jobs: read the capture topics of these bootstrap servers")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session(args.master)
    options = {"state": args.state, "max_messages": args.max_messages}
    if args.kafka:
        options["source"] = read_kafka_changes(spark, args.kafka, max_messages=args.max_messages or streaming.DEFAULT_MAX_MESSAGES)
    result = jobs[args.job](spark, args.root, **{k: v for k, v in options.items() if v is not None})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
