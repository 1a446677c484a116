"""Command line: run one job over an input folder.

    python -m strata list
    python -m strata run JOB INPUT_FOLDER [--show N] [--output PATH]
    python -m strata publish {commerce,clinic} INPUT_FOLDER OUT_FOLDER
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.plans import clinic, commerce, publish
from strata.session import build_session


def jobs() -> dict:
    out = {}
    for mod in (commerce, clinic, publish):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(fn, "__wrapped__"):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("input")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    pub = sub.add_parser("publish")
    pub.add_argument("what", choices=["commerce", "clinic"])
    pub.add_argument("input")
    pub.add_argument("out")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = build_session(app_name="strata")
    if args.cmd == "run":
        df = jobs()[args.job](spark, args.input)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    else:
        getattr(publish, f"publish_{args.what}")(spark, args.input, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
