"""Run a corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from nearvote.llm import jobs
from nearvote.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.language_predictions,
        jobs.benchmark_overlaps,
        jobs.packed_pieces,
        jobs.secret_spans,
        jobs.quality_verdicts,
        jobs.repeated_passages,
        jobs.simhash_components,
        jobs.deduplicated_lines,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nearvote.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds documents.parquet and its companions",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.input).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
