"""Entry point for ``python -m reelpulse`` and ``spark-submit``."""

import sys

from reelpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
