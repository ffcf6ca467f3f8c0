"""Run one corpus job from the command line."""

from argparse import ArgumentParser
from collections.abc import Sequence

from chainring.llm.jobs import JOBS
from chainring.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="chainring.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
