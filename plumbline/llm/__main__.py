"""Run one corpus job on a data folder and store its result."""

import argparse
import inspect

from plumbline.llm import jobs
from plumbline.session import build_session
from plumbline.sources.tables import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m plumbline.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
            job_parser.add_argument("data_dir")
            job_parser.add_argument("output_dir")
            job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    writes_files = "output_dir" in inspect.signature(arguments.job).parameters
    options = {"output_dir": arguments.output_dir} if writes_files else {}
    result_df = arguments.job(
        build_session(arguments.master), arguments.data_dir, **options
    )
    write_table(
        result_df, f"{arguments.output_dir}/results", arguments.job.__name__
    ).show()


if __name__ == "__main__":
    main()
