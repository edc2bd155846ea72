"""Command-line entry point: ``python -m tableprep.llm JOB INPUT_DIR [options]``."""

from collections.abc import Sequence

from tableprep.__main__ import job_parser, run_command
from tableprep.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    jobs = {job.__name__: job for job in JOBS}
    run_command(
        job_parser("tableprep.llm", "Prepare a text corpus for training.", jobs), argv
    )


if __name__ == "__main__":
    main()
