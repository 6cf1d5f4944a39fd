"""Command-line interface for running a text operator on a data directory and writing its result."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.llm.warc.derivatives import derive_archive
from tillroll.session import build_session
from tillroll.sources import tables

QUERIES = (
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.token_counts,
    queries.language_model_scores,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for job in (derive_archive, *QUERIES):
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data", help="the folder that holds the input")
        job_parser.add_argument(
            "output", help="the folder in which to store the result"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.default is None:
                job_parser.add_argument(f"--{name}", metavar="PATH")

    options = vars(parser.parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "data", "output")
    )
    if job is derive_archive:
        job(build_session(), input_path, output_path)
    else:
        print(
            f"stored in {tables.publish_version(job(build_session(), input_path, **options), output_path).path()}"
        )


if __name__ == "__main__":
    main()
