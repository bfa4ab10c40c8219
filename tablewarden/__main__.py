"""Entry point for `python -m tablewarden` and for spark-submit."""

import sys

from tablewarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
