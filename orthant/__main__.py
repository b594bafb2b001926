"""Entry point for ``python -m orthant`` and for ``spark-submit``."""

import sys

from orthant.cli import main

if __name__ == "__main__":
    sys.exit(main())
