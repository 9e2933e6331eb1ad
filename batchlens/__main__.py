"""Entry point for running jobs with ``python -m batchlens`` or ``spark-submit``."""

import sys

from batchlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
