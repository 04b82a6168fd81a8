"""Run one job from the command line.

    python -m arrecada JOB FEEDS_DIR [--target PATH] [--out PATH] [--format parquet|json|csv] [--show N]
    python -m arrecada search FEEDS_DIR [--numCDA N] [--minSaldo X] [--maxSaldo X]
        [--minAno Y] [--maxAno Y] [--natureza TEXT] [--sort-by ano|valor]
        [--sort-order asc|desc] [--limit N] [--offset N]
    python -m arrecada debtor FEEDS_DIR --numCDA N
    python -m arrecada --list

``--target`` is where a job that writes tables, exports or a stream keeps them; run
again with the same one, it replaces or continues what is there.  With
``--warehouse``, search and debtor take a published warehouse for FEEDS_DIR.
Without ``--out`` the first rows are printed.  The session takes its master
and settings from ``spark-submit`` or the environment; ``--master`` overrides.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from arrecada import jobs
from arrecada.plans import search, served
from arrecada.session import build_session
from arrecada.sources.feeds import read_feeds


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "feeds_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arrecada", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("feeds_dir", nargs="?")
    parser.add_argument("--target")
    parser.add_argument("--warehouse", action="store_true")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--numCDA")
    parser.add_argument("--minSaldo")
    parser.add_argument("--maxSaldo")
    parser.add_argument("--minAno", type=int)
    parser.add_argument("--maxAno", type=int)
    parser.add_argument("--natureza")
    parser.add_argument("--sort-by", default="ano", choices=sorted(search.SORT_KEYS))
    parser.add_argument("--sort-order", default="desc", choices=["asc", "desc"])
    parser.add_argument("--limit", type=int, default=100)
    parser.add_argument("--offset", type=int, default=0)
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(["search", "debtor", *job_names()]))
        return 0
    if args.job not in (*job_names(), "search", "debtor") or not args.feeds_dir:
        parser.error(f"unknown job or missing feeds folder: {args.job}")
    takes_target = args.job in job_names() and "target" in inspect.signature(
        getattr(jobs, args.job)).parameters
    if args.target and not takes_target:
        parser.error(f"{args.job} has no target")
    spark = build_session(args.master)
    if args.job == "search":
        given = {name: getattr(args, name) for name in served.SEARCH_ARGUMENTS}
        if args.warehouse:
            result = served.search_debts(served.open_warehouse(spark, args.feeds_dir), **given)
        else:
            result = search.search_debts(spark, read_feeds(spark, args.feeds_dir), **given)
    elif args.job == "debtor":
        if not args.numCDA:
            parser.error("debtor needs --numCDA")
        if args.warehouse:
            result = served.debtor_of_certificate(served.open_warehouse(spark, args.feeds_dir),
                                                  int(args.numCDA))
        else:
            result = search.debtor_of_certificate(spark, read_feeds(spark, args.feeds_dir),
                                                  int(args.numCDA))
    else:
        result = getattr(jobs, args.job)(
            spark, args.feeds_dir, **({"target": args.target} if args.target else {}))
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
