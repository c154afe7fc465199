"""Entry point for ``python -m stationlab`` and ``spark-submit``."""

import sys

from stationlab.cli import main

if __name__ == "__main__":
    sys.exit(main())
