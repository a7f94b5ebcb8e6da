"""CLI entry point: ``python -m quotawatch.llm JOB DATA_DIR [options]``."""

from quotawatch.cli import build_parser, discover_jobs, main
from quotawatch.llm import jobs

if __name__ == "__main__":
    main(
        parser=build_parser(
            discover_jobs(jobs), "Prepare text for training language models."
        )
    )
