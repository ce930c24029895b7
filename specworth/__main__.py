"""Entry point for ``python -m specworth`` and for ``spark-submit``."""

import sys

from specworth.cli import main

if __name__ == "__main__":
    sys.exit(main())
