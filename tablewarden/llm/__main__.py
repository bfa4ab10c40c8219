"""Command-line entry point for corpus jobs: `python -m tablewarden.llm JOB --data FOLDER`."""

import sys

from tablewarden.cli import main
from tablewarden.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
