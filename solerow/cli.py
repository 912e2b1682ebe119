"""List and run the built-in jobs from a shell or ``spark-submit``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from solerow.plans import registry
from solerow.session import get_local_session
from solerow.sources.folders import publish


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, registry.Job] | None = None
) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments.

    ``jobs`` maps names to the available jobs and defaults to the deduplication jobs.
    """
    jobs = jobs or registry.get_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job, options = jobs[args.job], {}
    if args.folder:
        if "folder" not in inspect.signature(job).parameters:
            parser.error(
                f"{args.job} keeps no tables of its own; use --output for its result"
            )
        options["folder"] = args.folder
    spark = (
        get_local_session(args.local)
        if args.local
        else SparkSession.builder.getOrCreate()
    )
    result = job(spark, args.data_dir, **options)
    if args.output:
        publish(result, args.output)
    else:
        result.show()


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="solerow", description="Run ready-made jobs.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--folder", help="where a job that keeps tables writes them"
    )
    run_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    return parser
