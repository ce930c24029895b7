"""Entry point for ``python -m specworth.llm`` and for ``spark-submit``."""

import sys

from specworth.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
