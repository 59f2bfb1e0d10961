"""Run a corpus job on the tables in a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from kickstand.llm import queries
from kickstand.runtime import build_session, scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.training_conversations,
        queries.token_counts,
        queries.token_matrices,
        queries.packed_pieces,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m kickstand.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of those below")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        JOBS[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
