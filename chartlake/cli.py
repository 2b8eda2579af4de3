"""Command-line interface to list jobs, run a job or SQL query, and show or save the result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from chartlake.jobs.registry import AREAS, JOBS, get_area_jobs
from chartlake.plans.layers import Layers, Options
from chartlake.session import build_session
from chartlake.sources.lakehouse import Lakehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_tables() if args.markdown else _format_job_list())
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)
    result = _run_job(parser, args) if args.command == "run" else _run_sql(args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    flags = {
        "lakehouse": args.lakehouse,
        "run_date": args.run_date,
        "continuous": args.continuous,
    }
    job_kwargs = dict(args.set) | {
        name: value for name, value in flags.items() if value
    }
    if unknown := job_kwargs.keys() - _get_job_parameters(job):
        parser.error(
            f"{args.job} takes {sorted(_get_job_parameters(job))}, but not {sorted(unknown)}"
        )
    if (args.database or args.continuous) and not args.lakehouse:
        parser.error("--database and --continuous need --lakehouse")
    if "run_date" in _get_job_parameters(job):
        job_kwargs.setdefault("run_date", _run_date("today"))

    spark = build_session(f"chartlake {args.job}")
    if args.lakehouse:
        job_kwargs["lakehouse"] = Lakehouse(
            spark, args.lakehouse, database=args.database
        )
    return job(spark, args.source, **job_kwargs)


def _run_sql(args: argparse.Namespace) -> DataFrame:
    spark = build_session("chartlake sql")
    run_date = args.run_date or _run_date("today")
    return Layers(spark, args.source, lakehouse=args.lakehouse, run_date=run_date).sql(
        args.query
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartlake", description="Music chart analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    list_parser = subparsers.add_parser("list", help="list the jobs")
    list_parser.add_argument(
        "--markdown", action="store_true", help="as tables, with their options"
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'chartlake list'"
    )
    run_parser.add_argument(
        "--database", help="also save the written tables in this catalog database"
    )
    run_parser.add_argument(
        "--continuous", action="store_true", help="keep a streaming job running"
    )
    run_parser.add_argument(
        "--set",
        type=_keyword_argument,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="any other argument of the job, such as depth=100",
    )

    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL over the data sets and tables"
    )
    sql_parser.add_argument("query", help="such as 'SELECT * FROM gold_rising_tracks'")

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "source", help="landing folder with the delivered data sets"
        )
        subparser.add_argument(
            "--lakehouse", help="folder in which tables are read and written"
        )
        subparser.add_argument(
            "--run-date", type=_run_date, help="yyyy-mm-dd; by default today"
        )
        subparser.add_argument(
            "--output", help="save the result in this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
    return parser


def _run_date(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _keyword_argument(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _get_job_parameters(job: Callable) -> set[str]:
    names = set()
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            names.add(parameter.name)
        elif parameter.kind is parameter.VAR_KEYWORD:
            names.update(Options.__annotations__)
    return names


def _get_job_summary(job: Callable) -> str:
    return job.__doc__.splitlines()[0].replace("``", "`")


def _format_job_list() -> str:
    lines = []
    for area in AREAS:
        lines.append(f"\n{area.__name__}")
        lines += [
            f"  {name:33} {_get_job_summary(job)}"
            for name, job in get_area_jobs(area).items()
        ]
    return "\n".join(lines).strip()


def _format_job_tables() -> str:
    lines = [
        "# Jobs",
        "",
        "Written by `chartlake list --markdown`. The docstrings tell more.",
    ]
    for area in AREAS:
        lines.append(
            f"\n## {area.__name__}\n\n| Job | Purpose | Options |\n| --- | --- | --- |"
        )
        for name, job in get_area_jobs(area).items():
            lines.append(
                f"| `{name}` | {_get_job_summary(job)} | {', '.join(sorted(_get_job_parameters(job)))} |"
            )
    return "\n".join(lines)
