"""Entry point for ``python -m wearcast`` and ``spark-submit``."""

import sys

from wearcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
