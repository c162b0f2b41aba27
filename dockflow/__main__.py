"""Run a dockflow job from the command line.

    python -m dockflow <job> <tables_dir> [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

``--set`` gives a job's parameters, such as ``warehouse_root`` or ``max_distance_m``;
times are written as in 2025-09-01T08:00:00. Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``python -m dockflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import typing

from dockflow.plans import jobs
from dockflow.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def parameters(job, settings: list[str]) -> dict:
    """NAME=VALUE texts as keyword arguments of the types that the job declares."""
    kinds, out = typing.get_type_hints(job), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in kinds or name in ("return", "spark", "tables_dir"):
            raise SystemExit(f"{job.__name__} has no parameter {name}")
        wanted = typing.get_args(kinds[name]) or (kinds[name],)
        read = dt.datetime.fromisoformat if dt.datetime in wanted else next((k for k in (int, float) if k in wanted), str)
        out[name] = read(value)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dockflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    job = getattr(jobs, args.job)
    settings = parameters(job, args.set)
    result = job(build_session(args.master), args.tables_dir, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
