"""Run one corpus job on a folder of tables."""

import argparse

from tollbook.jobs import discover_jobs
from tollbook.llm import queries
from tollbook.scratch import scratch_scope
from tollbook.session import build_session
from tollbook.sinks.editions import publish


def main() -> None:
    """Parse the command line, run the job and publish its result."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(prog="python -m tollbook.llm", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the result")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        result = publish(jobs[args.job](spark, args.data), args.output)
    print(f"{args.job}: {result.count()} rows in {args.output}")


if __name__ == "__main__":
    main()
