"""Command-line interface for the corpus jobs: ``python -m promolens.llm JOB --data PATH --export PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from promolens.llm.jobs import JOBS
from promolens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="promolens.llm",
        description="\n".join(
            f"{name:22}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of the input tables"
    )
    parser.add_argument(
        "--export", required=True, metavar="PATH", help="a new folder for the result"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for archives or matrices"
    )
    parser.add_argument(
        "--tokenizers",
        metavar="PATH",
        help="the folder of vocabularies (default: TOKENIZER_DIR)",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    job_kwargs = {
        name: value for name in ("output", "tokenizers") if (value := vars(args)[name])
    }
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported_args))}")
    job(build_session(), args.data, **job_kwargs).write.parquet(args.export)


if __name__ == "__main__":
    main()
