"""Run one job from the command line and print or store its result.

    python -m kpirecon <job> <base_dir> [name=value ...] [--out PATH] [--show N]

``job`` is a job name such as ``validate_all_kpis`` or ``otl_publish_run``;
``name=value`` pairs are passed to the job as keyword parameters. With
``--out`` the result is written there as Parquet, otherwise its first rows
are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kpirecon.jobs import checks, launch, safety, scorecard, supply
from kpirecon.session import build_session
from kpirecon.streaming import jobs as streams


def job_table() -> dict:
    jobs = {}
    for module in (scorecard, launch, supply, safety, checks, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs.setdefault(name, fn)
    return jobs


def typed(job, params: dict[str, str]) -> dict:
    """Parameter texts as the kinds of values that ``job`` takes by default:
    true or false, numbers, and lists separated by commas."""
    known = inspect.signature(job).parameters
    out = {}
    for name, text in params.items():
        default = known[name].default if name in known else None
        if isinstance(default, bool):
            if text.lower() not in ("true", "false"):
                raise ValueError(f"{name} is true or false, not {text!r}")
            out[name] = text.lower() == "true"
        elif isinstance(default, int | float):
            out[name] = type(default)(text)
        elif isinstance(default, list | tuple) or (name in known and "list[" in str(known[name].annotation)):
            out[name] = text.split(",")
        else:
            out[name] = text
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kpirecon", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("params", nargs="*", help="name=value parameters")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = job_table()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(jobs))}")
    params = typed(jobs[args.job], dict(p.split("=", 1) for p in args.params))
    spark = build_session(args.master) if args.master else build_session()
    df = jobs[args.job](spark, args.base_dir, **params)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
