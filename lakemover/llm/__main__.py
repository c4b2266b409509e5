"""Run a predefined corpus job: `python -m lakemover.llm line_dedup --data-dir tables --output result`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from lakemover import build_session
from lakemover.llm import queries

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "lakemover.llm",
        epilog="\n".join(f"{name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
