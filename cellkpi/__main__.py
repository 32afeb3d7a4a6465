"""Command-line entry point: ``python -m cellkpi JOB SOURCE [TARGET]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from cellkpi.jobs import all_jobs
from cellkpi.runtime.session import build_session
from cellkpi.runtime.workspace import Output
from cellkpi.sources.tables import Source


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and show its first rows. ``jobs`` defaults to the network jobs."""
    jobs = jobs or all_jobs()
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="cellkpi",
        description="Radio-network quality analytics on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("source", help="the folder that holds the input tables")
    parser.add_argument(
        "target", nargs="?", help="the folder for the job's tables and models"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="take a table, such as calls or cause_model, from this file or folder instead",
    )
    args = parser.parse_args(argv)
    source = Source(args.source, **dict(args.table))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cellkpi").setLevel(logging.INFO)
    spark, job = build_session(), jobs[args.job]
    if "target" in inspect.signature(job).parameters:
        result_df = job(spark, source, args.target)
    elif args.target:
        result_df = Output(spark, args.target).table(args.job, job(spark, source))
    else:
        result_df = job(spark, source)
    result_df.show(args.rows)


if __name__ == "__main__":
    main()
