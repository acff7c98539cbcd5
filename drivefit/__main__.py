"""Command line: load datasets into a store, look at its report, or run a query over a folder of raw tables.

    python -m drivefit load /data/fleet-export --store /data/store
    python -m drivefit load /data/published --version v1.0-mini --store /data/store --set sync_threshold_ms=50
    python -m drivefit view leaderboard --store /data/store
    python -m drivefit view scene_lookup --store /data/store --scene scene-0061
    python -m drivefit query drs /data/fleet-export --out /data/reports/drs
    python -m drivefit list
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.plans import jobs, queries, views
from drivefit.plans.tables import Fleet
from drivefit.session import build_session
from drivefit.sources.store import TableStore


def available() -> dict[str, object]:
    """Query functions of `drivefit.plans.queries`: public functions taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def configured(settings: list[str]) -> ReadinessConfig:
    """The default configuration with `name=value` settings; values of several numbers are separated by commas."""
    changed = {}
    defaults = {f.name: getattr(DEFAULT_CONFIG, f.name) for f in fields(ReadinessConfig)}
    for setting in settings:
        name, _, value = setting.partition("=")
        default = defaults.get(name)
        if isinstance(default, tuple) and isinstance(default[0], (str, float)):
            changed[name] = tuple(type(default[0])(part) for part in value.split(","))
            if name == "weights" and len(changed[name]) != len(default):
                raise ValueError(f"weights needs {len(default)} numbers")
        elif isinstance(default, (int, float, str)):
            changed[name] = type(default)(value)
        else:
            raise ValueError(f"no setting {name}")
    return replace(DEFAULT_CONFIG, **changed)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="python -m drivefit", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = top.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="store a dataset, score everything stored and refresh the report")
    load.add_argument("root", help="folder of raw tables")
    load.add_argument("--version", help="the dataset is in its published form, JSON arrays in this folder below root")
    view = commands.add_parser("view", help="show a view of the stored report")
    view.add_argument("name", choices=sorted(views.VIEWS))
    view.add_argument("--scene", help="name of the scene to show")
    query = commands.add_parser("query", help="run a query over a folder of raw tables")
    query.add_argument("name", choices=sorted(available()), metavar="name")
    query.add_argument("root")
    commands.add_parser("list", help="list the queries")
    for command in (load, view):
        command.add_argument("--store", required=True, help="folder of the stored tables, shared by all executors")
        command.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a scoring setting, such as sync_threshold_ms=50")
    for command in (load, view, query):
        command.add_argument("--out", help="write the result here instead of showing it")
        command.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
        command.add_argument("--show", type=int, default=20, help="rows to show when not writing")
        command.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    return top


def result(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """What a command shows or writes."""
    if args.command == "query":
        return available()[args.name](spark, args.root)
    store, config = TableStore(spark, args.store), configured(args.set)
    if args.command == "view":
        return views.view(store, args.name, args.scene, config)
    fleet = Fleet.published(spark, args.root, args.version, config) if args.version else Fleet(spark, args.root, config=config, strict=True)
    return jobs.dataset_report(fleet, store)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(available().items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    shown = result(build_session(args.master, app_name=f"drivefit-{args.command}"), args)
    if args.out:
        shown.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        shown.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
