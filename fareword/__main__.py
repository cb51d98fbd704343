"""CLI entry point for ``python -m fareword`` and ``spark-submit``."""

import sys

from fareword.cli import main

if __name__ == "__main__":
    sys.exit(main())
