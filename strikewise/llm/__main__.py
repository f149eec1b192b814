"""Command-line interface for corpus jobs: `python -m strikewise.llm JOB DATA_DIR [options]`."""

from collections.abc import Sequence

from strikewise import cli
from strikewise.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job, then show the first rows of its result or write the full result to Parquet."""
    description = "Prepare text corpora for training language models."
    cli.main(argv, cli.build_parser("strikewise.llm", description, [jobs]))


if __name__ == "__main__":
    main()
