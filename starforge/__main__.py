"""Entry point for ``python -m starforge`` and ``spark-submit``."""

import sys

from starforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
