"""Command line: run a job over a data folder, publish a bundle, or score requests.

    python -m pyrocast list
    python -m pyrocast run NAME --data FOLDER --out PATH
    python -m pyrocast publish --data FOLDER --out BUNDLE --as-of YYYY-MM-DD
    python -m pyrocast score --bundle BUNDLE --requests PARQUET --out PATH
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyrocast.plans import detection_jobs, model_jobs, risk_map, scenarios
from pyrocast.session import build_session
from pyrocast.sources.tables import read_detections


def _jobs() -> dict:
    found = {}
    for module in (detection_jobs, model_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pyrocast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    pub = sub.add_parser("publish")
    pub.add_argument("--data", required=True)
    pub.add_argument("--out", required=True)
    pub.add_argument("--as-of", type=dt.date.fromisoformat, default=risk_map.DEFAULT_AS_OF)
    score = sub.add_parser("score")
    score.add_argument("--bundle", required=True)
    score.add_argument("--requests", required=True)
    score.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    if args.command == "run":
        _jobs()[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    elif args.command == "publish":
        risk_map.publish_risk_map(spark, read_detections(spark, args.data), args.out, args.as_of)
    elif args.command == "score":
        requests = spark.read.parquet(args.requests)
        scenarios.write_scored_requests(scenarios.score_requests(spark, requests, args.bundle), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
