"""Run a corpus job over a folder of tables and write its result as Parquet."""

from argparse import ArgumentParser

from civiscope.llm.jobs import JOBS
from civiscope.session import build_session


def main() -> None:
    parser = ArgumentParser(prog="civiscope.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--result", required=True, help="a new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    spark = build_session(f"civiscope {args.job}", args.local)
    JOBS[args.job](spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
