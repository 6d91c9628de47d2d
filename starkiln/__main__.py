"""Entry point for ``python -m starkiln`` and ``spark-submit``."""

import sys

from starkiln.cli import main

if __name__ == "__main__":
    sys.exit(main())
