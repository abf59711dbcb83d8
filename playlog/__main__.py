"""CLI entry point for ``python -m playlog`` and ``spark-submit``."""

import sys

from playlog.cli import main

if __name__ == "__main__":
    sys.exit(main())
