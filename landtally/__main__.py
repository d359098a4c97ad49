"""Command-line entry point for ``python -m landtally`` and ``spark-submit``."""

import sys

from landtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
