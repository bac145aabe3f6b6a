"""CLI entry point for the corpus jobs: ``python -m forecourt.llm --help``."""

import sys

from forecourt.cli import main
from forecourt.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
