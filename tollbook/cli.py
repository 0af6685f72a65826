"""Run the jobs from the command line."""

import argparse
import inspect
import tomllib
from collections.abc import Container, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tollbook.config import (
    Config,
    build_write_policy,
    load_configured_snapshots,
    build_target,
)
from tollbook.jobs import get_all_jobs
from tollbook.scratch import scratch_scope
from tollbook.session import build_session
from tollbook.sinks.editions import publish
from tollbook.streaming.launch import start_ledger


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _read_config(path: str) -> Config:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _build_job_kwargs(
    spark: SparkSession, config: Config, parameters: Container[str]
) -> dict:
    """Build the configured snapshot, target and write policy arguments that the job accepts."""
    job_kwargs = {
        name: build_target(spark, config, name)
        for name in ("insert_only", "upsert")
        if name in config and name in parameters
    }
    if "snapshots" in config and "snapshots" in parameters:
        job_kwargs["snapshots"] = load_configured_snapshots(spark, config)
    if "policy" in parameters:
        job_kwargs["policy"] = build_write_policy(config)
    if not job_kwargs:
        raise SystemExit("The job takes none of the sections of the settings.")
    return job_kwargs


def _run_job(args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output": f"{args.output}/tables"} if "output" in parameters else {}
    for name, label in ("start", "start position"), ("months", "month"):
        if getattr(args, name) is not None:
            if name not in parameters:
                raise SystemExit(f"{args.job} takes no {label}.")
            job_kwargs[name] = getattr(args, name)
    spark = _get_or_create_session()
    if args.config:
        job_kwargs |= _build_job_kwargs(spark, args.config, parameters)
    with scratch_scope(spark):
        result = publish(job(spark, args.data, **job_kwargs), f"{args.output}/result")
    print(f"{args.job}: {result.count()} rows in {args.output}/result")


def _run_stream(args: argparse.Namespace) -> None:
    start_ledger(_get_or_create_session(), args.config, args.once).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tollbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job", choices=sorted(get_all_jobs()), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", required=True, help="folder for the result and the job's tables"
    )
    run.add_argument(
        "--start", type=int, help="-1 for earliest, 0 for latest, or epoch ms"
    )
    run.add_argument(
        "--month",
        dest="months",
        action="append",
        type=lambda month: date.fromisoformat(f"{month}-01"),
        help="a month to work out again, such as 2023-06; may be repeated",
    )
    run.add_argument(
        "--config", type=_read_config, help="settings with snapshots and targets"
    )
    run.set_defaults(command=_run_job)

    stream = subparsers.add_parser("stream", help="run the live ledger job")
    stream.add_argument(
        "config", type=_read_config, help="settings, like conf/ledger.example.toml"
    )
    stream.add_argument("--once", action="store_true", help="stop after catching up")
    stream.set_defaults(command=_run_stream)

    args = parser.parse_args(argv)
    args.command(args)
