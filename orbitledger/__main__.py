"""Run a ready-made job from the command line.

    python -m orbitledger list
    python -m orbitledger run product_report --tables /data/campaign --out /data/reports/product_report
    python -m orbitledger run status_counts --tables /data/campaign --show 20
    python -m orbitledger run claim_new_work --tables /data/campaign --out /data/claims/today \\
        --set processor_id=2 --set worker_id=night-1 --set n=500 --set now=2026-09-01T06:00:00 --set state_dir=/data/state

A job reads the tables of ``--tables`` (one ``<name>.parquet`` per table) and either writes
its result as Parquet to ``--out`` (a new folder) or prints the first rows. Jobs that change
tables write new versions of them to ``state_dir``, where the next job finds them; without
one, changes stay in a private folder under ``spark.checkpoint.dir`` (pass it with ``--conf``).
``--set`` gives a job's own parameters; ``list`` shows them with their defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys
from collections.abc import Callable

PLAN_MODULES = (
    "audits", "catalog", "tiles", "worksets", "ledger", "runs", "workers", "reports", "mining", "history", "clouds", "purge", "rebuild", "streams",
)


def jobs() -> dict[str, Callable]:
    """Every ready-made job: public functions of the plan modules taking (spark, tables_dir)."""
    found: dict[str, Callable] = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"orbitledger.plans.{mod_name}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def parameters(job: Callable, given: list[str]) -> dict[str, object]:
    """``name=value`` texts as arguments of ``job``, converted to the types it declares."""
    kinds: dict[str, Callable[[str], object]] = {
        "int": int,
        "float": float,
        "str": str,
        "bool": lambda text: text.lower() in ("1", "true", "yes"),
        "dt.date": dt.date.fromisoformat,
        "dt.datetime": dt.datetime.fromisoformat,
    }
    known = list(inspect.signature(job).parameters.values())[2:]
    declared = {p.name: str(p.annotation).removesuffix(" | None") for p in known}
    found = {}
    for item in given:
        name, _, value = item.partition("=")
        if declared.get(name) not in kinds:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(declared) or 'none'}")
        found[name] = kinds[declared[name]](value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orbitledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the ready-made jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one <name>.parquet per table")
    run.add_argument("--out", help="new folder to write the result to, as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, when not set by the launcher")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    run.add_argument("--set", action="append", default=[], help="a parameter of the job, name=value", dest="given")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
            for p in list(inspect.signature(registry[name]).parameters.values())[2:]:
                print(f"{'':30s}{p.name} = {p.default}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m orbitledger list`", file=sys.stderr)
        return 2

    try:
        given = parameters(registry[args.job], args.given)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2

    from orbitledger.session import build_session
    from orbitledger.sources.storage import clear_working_tables

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"orbitledger-{args.job}", conf=conf)
    result = registry[args.job](spark, args.tables, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    clear_working_tables(spark)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
