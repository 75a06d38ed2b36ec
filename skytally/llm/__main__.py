"""Run one corpus job over the tables of a folder, and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from skytally.llm import jobs
from skytally.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.license_families,
        jobs.surrogate_texts,
        jobs.toxicity_scores,
        jobs.shuffled_shards,
        jobs.near_duplicate_classes,
        jobs.packed_pieces,
        jobs.embedding_components,
        jobs.quality_verdicts,
        jobs.sampled_segmentations,
        jobs.deduplicated_lines,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser("skytally.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the tables are"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](
        build_session(f"skytally {options.job}"), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
