"""CLI entry point for ``python -m lotcast`` and ``spark-submit``."""

import sys

from lotcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
